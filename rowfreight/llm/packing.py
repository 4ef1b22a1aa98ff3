"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). Pieces are placed longest first. Among the
open sequences that can take a piece under every constraint, the one whose
remaining capacities would have the smallest weighted norm is chosen.

Documents are dealt evenly over groups of a few thousand; each group is packed
by one task, which costs at most a few part-filled sequences per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfreight.llm.tokens import encoder
from rowfreight.llm.workers import frugal
from rowfreight.session import ship_package


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each remainder counts in the choice."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.05)


def best_fit(lengths: np.ndarray, room: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, chosen longest piece first."""
    full = np.array([room.tokens, room.documents, room.attention], dtype=np.float64)
    weights = np.array(room.weights)[:, None] / full[:, None] ** 2
    left = np.zeros((3, len(lengths)))
    opened = 0
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        need = np.array([[n], [1], [n * n]], dtype=np.float64)
        chosen = opened
        if n < room.tokens and opened:
            rest = left[:, :opened] - need
            norm = np.where((rest >= 0).all(axis=0), (weights * rest * rest).sum(axis=0), np.inf)
            best = int(norm.argmin())
            chosen = best if norm[best] < np.inf else opened
        if chosen == opened:
            left[:, opened] = full
            opened += 1
        sequence[i] = chosen
        offset[i] = room.tokens - left[0, chosen]
        left[:, chosen] -= need[:, 0]
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    room: Capacity = Capacity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    group_documents: int = 4096,
    max_words: int = 1_000_000,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A document is its token ids and ``end_id``; a null or empty text is the
    end id alone. Only documents longer than a sequence are cut, into whole
    sequences and a last shorter piece. ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit integers. Rows with null or repeated ids
    are packed like any other. An empty table gives an empty result.
    ``max_words`` is how many distinct words a worker remembers the ids of:
    fewer take less memory and more time.
    """
    if min(room.tokens, room.documents) < 1 or room.attention < room.tokens**2:
        raise ValueError("a sequence must be able to hold one piece of full length")
    groups = max(1, -(-docs.count() // group_documents))
    # Dealt by row number, so that no id or text can fill a group.
    dealt = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int").alias("group"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer, max_words=max_words)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                ids = [b + end for b in words.encode(part["text"].to_pylist())]
                yield pa.record_batch([part["doc_id"], part["group"], pa.array(ids, pa.binary())], ["doc_id", "group", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        group, ids = table["group"][0].as_py(), table["ids"].to_pylist()
        sizes = np.array([len(b) // 4 for b in ids])
        pieces = -(-sizes // room.tokens)
        row = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * room.tokens
        length = np.minimum(sizes[row] - start, room.tokens)
        sequence, offset = best_fit(length, room)
        out = pa.table(
            {
                "doc_id": table["doc_id"].take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids": pa.array([ids[r][4 * s : 4 * (s + n)] for r, s, n in zip(row, start, length)], pa.binary()),
                "sequence_id": pa.array((group << 32) + sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
            }
        )
        yield from out.to_batches(max_chunksize=1000)

    ship_package(docs.sparkSession)
    encoded = dealt.mapInArrow(frugal(encode), "doc_id long, `group` int, ids binary")
    return encoded.repartitionById(groups, F.col("group")).mapInArrow(
        frugal(pack), "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
