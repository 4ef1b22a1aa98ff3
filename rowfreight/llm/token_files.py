"""Token ids in a compressed binary format: patched frame-of-reference blocks.

Ids are stored in blocks of 512. A block keeps its smallest id, and every id's
distance from it in as many bits as a chosen percentile of the distances
needs; the few larger distances go to an exception list whole. An index holds
where each block starts, so any run of ids can be read on its own.

A segment is one row of the table: whole documents' ids as one binary value,
with the documents' ids and lengths beside it. Parquet carries the segments,
so an executor that is lost while writing leaves no partial file behind.

Payload layout, little-endian: ``u64 ids, u32 blocks``; per block ``u32
smallest``, ``u8 width`` and ``u32 exceptions before the block``; ``u32 index``
(first packed word of each block, and the end); packed ``u64`` words; exception
places ``u16``; exception distances ``u32``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfreight.llm.tokens import encoder
from rowfreight.llm.workers import frugal
from rowfreight.operators.ordinals import exclusive_prefix_sums
from rowfreight.session import config_side, materialize, scratch_path, ship_package

BLOCK = 512
LANES = BLOCK // 64
SEGMENT = "part int, segment long, n_ids long, payload binary, doc_ids array<long>, doc_lengths array<long>"


def _bits(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack_ids(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """One payload from unsigned 32-bit ids; ``percentile`` of a block's ids fit its width."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint32)
    padded[:n] = ids
    if n:
        padded[n:] = ids[-1]
    grid = padded.reshape(blocks, BLOCK)
    low = grid.min(axis=1) if n else np.zeros(0, np.uint32)
    away = grid - low[:, None]
    rank = min(BLOCK - 1, int(percentile * BLOCK))
    width = _bits(np.partition(away, rank, axis=1)[:, rank]) if n else np.zeros(0, np.uint8)
    outlier = away >> width[:, None] > 0
    of_block, place = np.nonzero(outlier)
    before = np.searchsorted(of_block, np.arange(blocks))
    index = np.concatenate([[0], np.cumsum(width.astype(np.int64) * LANES)])
    words = np.zeros(index[-1], dtype=np.uint64)
    kept = np.where(outlier, 0, away).astype(np.uint64)
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        lanes = kept[chosen].reshape(-1, 64).T.copy()
        packed = np.zeros((int(w), lanes.shape[1]), dtype=np.uint64)
        for i in range(64):
            word, shift = divmod(i * int(w), 64)
            packed[word] |= lanes[i] << np.uint64(shift)
            if shift + w > 64:
                packed[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        at = index[chosen][:, None] + np.arange(int(w) * LANES)
        words[at] = packed.T.reshape(len(chosen), -1)
    return b"".join(
        [
            np.array([n], "<u8").tobytes(),
            np.array([blocks], "<u4").tobytes(),
            low.astype("<u4").tobytes(),
            width.tobytes(),
            before.astype("<u4").tobytes(),
            index.astype("<u4").tobytes(),
            words.astype("<u8").tobytes(),
            place.astype("<u2").tobytes(),
            away[of_block, place].astype("<u4").tobytes(),
        ]
    )


def unpack_ids(payload: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a payload, or of its blocks ``first_block`` up to ``last_block`` alone."""
    n, blocks = int(np.frombuffer(payload, "<u8", 1)[0]), int(np.frombuffer(payload, "<u4", 1, 8)[0])
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    low, width, before, index = take("<u4", blocks), take("u1", blocks), take("<u4", blocks), take("<u4", blocks + 1)
    words = take("<u8", int(index[-1]))
    exceptions = (len(payload) - at) // 6
    place, distance = take("<u2", exceptions), take("<u4", exceptions)
    last_block = blocks if last_block is None else min(last_block, blocks)
    wanted = np.arange(first_block, last_block)
    out = np.zeros((len(wanted), BLOCK), dtype=np.uint32)
    for w in np.unique(width[wanted]):
        if not w:
            continue
        chosen = np.flatnonzero(width[wanted] == w)
        spans = words[index[wanted[chosen]][:, None].astype(np.int64) + np.arange(int(w) * LANES)]
        packed = spans.reshape(-1, int(w)).T.copy()
        lanes = np.empty((64, packed.shape[1]), dtype=np.uint64)
        mask = np.uint64((1 << int(w)) - 1)
        for i in range(64):
            word, shift = divmod(i * int(w), 64)
            value = packed[word] >> np.uint64(shift)
            if shift + w > 64:
                value = value | packed[word + 1] << np.uint64(64 - shift)
            lanes[i] = value & mask
        out[chosen] = lanes.T.reshape(len(chosen), BLOCK)
    bounds = np.append(before, exceptions)
    lo, hi = (int(bounds[first_block]), int(bounds[last_block])) if len(wanted) else (0, 0)
    owner = np.searchsorted(bounds, np.arange(lo, hi), side="right") - 1 - first_block
    out[owner, place[lo:hi]] = distance[lo:hi]
    out += low[wanted][:, None]
    return out.reshape(-1)[: max(0, min(n, last_block * BLOCK) - first_block * BLOCK)]


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_ids: int = 1 << 19,
) -> DataFrame:
    """Write every document's ids and ``end_id``, in ascending id order, and read the segments back.

    A null text is an empty one. Rows with a null id come first; rows with
    equal ids follow each other. An empty table gives no segments.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, segment = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        held: list[bytes] = []
        owners: list[int | None] = []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            columns = [[part], [segment], [len(ids)], [pack_ids(ids)], [owners], [[len(b) // 4 for b in held]]]
            names = ["part", "segment", "n_ids", "payload", "doc_ids", "doc_lengths"]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                held += [b + end for b in words.encode(some["text"].to_pylist())]
                owners += some["doc_id"].to_pylist()
                if sum(map(len, held)) >= 4 * segment_ids:
                    yield flush()
                    held, owners, segment = [], [], segment + 1
        if held:
            yield flush()

    ship_package(spark)
    path = path or scratch_path(spark, "token-files")
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(frugal(encode), SEGMENT).write.option("compression", "none").parquet(path)
    return spark.read.parquet(path)


def read_documents(segments: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids`` from written segments.

    ``start`` counts the ids of all documents before it; ``ids`` holds its ids
    with the end id as little-endian unsigned 32-bit integers.
    """
    sizes = segments.select("part", "segment", "n_ids").withColumn("all", F.lit(0))
    starts = exclusive_prefix_sums(sizes, ["all"], ["segment"], [F.col("part")], {"base": F.col("n_ids")})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = unpack_ids(batch["payload"][row].as_py()).astype("<u4").tobytes()
                lengths = np.array(batch["doc_lengths"][row].as_py(), dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                out = pa.record_batch(
                    [
                        batch["doc_ids"][row].values,
                        pa.array(batch["base"][row].as_py() + ends - lengths, pa.int64()),
                        pa.array(lengths),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                yield from (out.slice(i, 500) for i in range(0, out.num_rows, 500))

    ship_package(segments.sparkSession)
    starts = materialize(starts.select("part", "segment", "base"), "segment-starts")
    placed = segments.join(config_side(starts), ["part", "segment"])
    return placed.select("payload", "doc_ids", "doc_lengths", "base").mapInArrow(
        frugal(decode), "doc_id long, start long, n_tokens long, ids binary"
    )
