"""Counting documents' tokens in flat token files by scanning for separators.

A flat token file is a bare run of token ids in which an end-of-document id
follows each document; nothing says where documents lie. The file is stored
as consecutive blocks. Each block is searched on its own for the separator;
a document that crosses blocks is put together with a prefix scan over one
small row per block, so no block is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.llm.tokens import encoder
from rowfreight.session import scratch_path, ship_package

BLOCK_IDS = 1 << 20
BLOCKS = "file long, block long, ids binary"


def write_token_blocks(
    docs: DataFrame, tokenizer: str, end_id: int, path: str | None = None, text_col: str = "text", block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Write the texts' ids as flat files of 16-bit ids and read their blocks back.

    Each task writes one file; ``end_id`` must be an id that texts never
    get, and the vocabulary must fit 16 bits. A null text is an empty one.
    """
    if end_id >= 1 << 16:
        raise ValueError("16-bit token files need ids below 65,536")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file, block, held = encoder(tokenizer, True), TaskContext.get().partitionId(), 0, b""
        end, width = np.array([end_id], dtype="<u2").tobytes(), 2 * block_ids
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                ids = words.encode(batch.slice(at, 2048)["text"].to_pylist())
                held += b"".join(np.frombuffer(b, "<u4").astype("<u2").tobytes() + end for b in ids)
                while len(held) >= width:
                    yield pa.record_batch([[file], [block], [held[:width]]], ["file", "block", "ids"])
                    held, block = held[width:], block + 1
        if held:
            yield pa.record_batch([[file], [block], [held]], ["file", "block", "ids"])

    ship_package(docs.sparkSession)
    path = path or scratch_path(docs.sparkSession, "token-blocks")
    texts = docs.select(F.col(text_col).alias("text"))
    texts.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def raw_token_blocks(spark, path: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Blocks of existing raw ``.bin`` token files below ``path`` (each under 2 GB)."""
    files = spark.read.format("binaryFile").load(path)
    blocks = F.sequence(F.lit(0).cast("long"), F.expr(f"greatest(length - 1, 0L) div {2 * block_ids}"))
    return files.select("path", "content", F.explode(blocks).alias("block")).select(
        F.col("path").alias("file"), "block", F.expr(f"substring(content, int(block * {2 * block_ids}) + 1, {2 * block_ids})").alias("ids")
    )


def count_document_tokens(blocks: DataFrame, end_id: int) -> DataFrame:
    """One row per document: ``file, document, start, n_tokens``.

    ``document`` numbers a file's documents from 0, ``start`` is the place of
    the first id, and the separator is not counted. Ids after a file's last
    separator are an unfinished document and count as one. Repeated
    separators are empty documents. Null or empty blocks hold no ids. ``ids``
    are little-endian unsigned 16-bit; other columns are ignored.
    """
    kind = blocks.schema["file"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch["ids"][row].as_py() or b"", "<u2")
                ends = np.flatnonzero(ids == end_id)
                yield pa.record_batch(
                    [batch["file"].slice(row, 1), batch["block"].slice(row, 1), [len(ids)], [ends]],
                    schema=pa.schema(
                        [
                            ("file", batch["file"].type),
                            ("block", pa.int64()),
                            ("n_ids", pa.int64()),
                            ("ends", pa.list_(pa.int64())),
                        ]
                    ),
                )

    ship_package(blocks.sparkSession)
    found = blocks.select("file", F.col("block").cast("long"), "ids").mapInArrow(
        scan, f"file {kind}, block long, n_ids long, ends array<long>"
    )
    # The scan state before a block: ids and separators so far, and the last separator.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("at", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    placed = placed.withColumn("last", F.when(F.size("ends") > 0, F.col("at") + F.element_at("ends", -1)))
    placed = placed.select(
        "*",
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("document"),
        F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull().alias("final"),
    )
    closing = F.col("at") + F.col("n_ids")
    open_tail = F.col("final") & (closing - 1 > F.coalesce("last", "carried"))
    ends = F.when(open_tail, F.concat("ends", F.array("n_ids"))).otherwise(F.col("ends"))
    spans = placed.withColumn("ends", ends).select(
        "file",
        "document",
        "at",
        F.posexplode(F.arrays_zip(F.col("ends").alias("end"), F.concat(F.array(F.col("carried") - F.col("at")), "ends").alias("previous"))).alias("n", "span"),
    )
    return spans.where("span.end IS NOT NULL").select(
        "file",
        (F.col("document") + F.col("n")).alias("document"),
        (F.col("at") + F.col("span.previous") + 1).alias("start"),
        (F.col("span.end") - F.col("span.previous") - 1).alias("n_tokens"),
    )
