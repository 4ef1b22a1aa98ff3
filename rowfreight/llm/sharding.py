"""Shuffling a corpus into shards with a two-pass external shuffle.

Pass one scatters rows uniformly, by a seeded hash, into buckets that fit in
a task's memory. Pass two shuffles each bucket with Fisher-Yates and writes
it. Laid end to end, the buckets are one random order of the whole corpus,
which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.session import config_side, materialize, scratch_path, ship_package

BUCKET_BYTES = 16 << 20


def _fisher_yates(rows: int, seed: int) -> np.ndarray:
    """A uniformly random order; numpy's ``permutation`` is a Fisher-Yates shuffle."""
    return np.random.default_rng(seed).permutation(rows)


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    path: str | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` as Parquet folders ``shard=0..`` below ``path`` and read them back.

    Adds ``slot`` (the row's place in its shard, from 0 without gaps) and
    ``shard``; columns of ``docs`` with these names are replaced. All rows are
    written, null ids and texts and repeated rows too; rows equal in id and
    text share a bucket. A rerun over the same
    rows gives the same shards. An empty table gives an empty result.
    Without ``path`` a new folder below the checkpoint folder is taken.
    """
    cols = [c for c in docs.columns if c not in ("slot", "shard")]
    spark, text = docs.sparkSession, F.col(text_col)
    spread = F.xxhash64(F.lit(seed), F.col(id_col), text)
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text) + 64), F.lit(0))).first()
    parallel = spark.sparkContext.defaultParallelism
    # Small inputs still use every core; large ones are bounded by memory.
    buckets = max(1, min(rows // 1000, 4 * parallel), -(-size // bucket_bytes))
    bucket = F.pmod(spread, F.lit(buckets)).cast("int")

    # Two longs for each 16 MB of text: a small table, summed in one window.
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        counts.select("_bucket", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_start")), "bucket-starts"
    )
    tagged = docs.select(F.struct(*cols).alias("doc"), bucket.alias("_bucket"), spread.alias("_spread"))
    tagged = tagged.join(config_side(starts), "_bucket").select("doc", "_bucket", "_start", "_spread")
    schema = docs.select(*cols, F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema

    def shuffle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        number, start = table["_bucket"][0].as_py(), table["_start"][0].as_py()
        # Rows arrive in any order; a fixed one makes the shuffle repeatable.
        fixed = np.argsort(table["_spread"].to_numpy(), kind="stable")
        order = fixed[_fisher_yates(len(fixed), seed * 1_000_003 + number)]
        place = start + np.arange(len(order), dtype=np.int64)
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        rows_of = pa.Table.from_batches([pa.RecordBatch.from_struct_array(c) for c in table["doc"].chunks])
        out = rows_of.take(pa.array(order))
        out = out.append_column("slot", pa.array(slot)).append_column("shard", pa.array(shard.astype(np.int32)))
        yield from out.to_batches(max_chunksize=1000)

    ship_package(spark)
    path = path or scratch_path(spark, "shards")
    shuffled = tagged.repartitionById(buckets, F.col("_bucket")).mapInArrow(shuffle_bucket, schema)
    shuffled.write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
