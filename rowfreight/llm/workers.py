"""Memory of Python workers, which live on between tasks beside the executor's own."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def give_back_memory() -> None:
    """Return freed memory to the system, which allocators keep otherwise."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def frugal(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``task`` over record batches, after which the worker keeps no free memory."""

    @wraps(task)
    def run(batches: Batches) -> Batches:
        yield from task(batches)
        give_back_memory()

    return run
