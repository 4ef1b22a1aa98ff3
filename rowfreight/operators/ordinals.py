"""Running numbers over huge partitions without putting a partition in one task.

Numbering a job's records in order, or giving each page its first record
index, is a prefix sum over an ordered partition. One window over the whole
partition would put a job holding a third of all rows into one task, so the
sum runs in two levels: rows are grouped into buckets that follow the order
(bucket totals are a small table, summed with a window per partition), then
each bucket is summed on its own, and the two are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.session import materialize


def exclusive_prefix_sums(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[Column],
    values: dict[str, Column],
) -> DataFrame:
    """Add, for each ``out: value``, the sum of ``value`` over earlier rows of ``part``.

    ``buckets`` must be non-decreasing along ``order`` within a partition
    (for example ``floor(record_index / 2**20)``); each bucket is summed by
    one task, and only bucket totals cross buckets. All values share the
    same two passes.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    tmp = {out: f"_v_{out}" for out in values}
    df = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    df = df.select("*", *[v.cast("long").alias(tmp[o]) for o, v in values.items()])
    totals = df.groupBy(*part, *names).agg(*[F.sum(t).alias(t + "_sum") for t in tmp.values()])
    by_bucket = Window.partitionBy(*part).orderBy(*names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = totals.select(
        *part,
        *names,
        *[F.coalesce(F.sum(t + "_sum").over(by_bucket), F.lit(0)).alias(t + "_base") for t in tmp.values()],
    )
    in_bucket = Window.partitionBy(*part, *names).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = df.select(
        "*", *[F.coalesce(F.sum(t).over(in_bucket), F.lit(0)).alias(t + "_in") for t in tmp.values()]
    )
    df = df.join(totals, [*part, *names])
    df = df.select("*", *[(F.col(t + "_base") + F.col(t + "_in")).alias(o) for o, t in tmp.items()])
    return df.drop(*names, *[c for t in tmp.values() for c in (t, t + "_base", t + "_in")])


def exclusive_prefix_sum(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    buckets: Sequence[Column],
    value: Column,
    out: str,
) -> DataFrame:
    """One-value form of :func:`exclusive_prefix_sums`."""
    return exclusive_prefix_sums(df, part, order, buckets, {out: value})


def ordinal_in_order(
    df: DataFrame, part: Sequence[str], order_col: str, flag: Column, out: str, bucket_size: int = 1 << 20
) -> DataFrame:
    """Number the rows where ``flag`` holds from 0 per ``part`` along a long ``order_col``.

    Rows where ``flag`` is false get null.
    """
    df = exclusive_prefix_sum(
        df,
        part,
        [order_col],
        [F.floor(F.col(order_col) / F.lit(bucket_size))],
        F.when(flag, 1).otherwise(0),
        "_before",
    )
    return df.withColumn(out, F.when(flag, F.col("_before"))).drop("_before")


def global_rank(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be total) without one task.

    The sort range-partitions the rows, which are stored once with their
    partition: evaluating the sort again could draw other range bounds. Each
    partition's size is counted (a table of one row per partition), partitions
    are offset by the sizes of the ones before them, and rows are numbered
    inside their partition.
    """
    ranked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    ranked = materialize(ranked, "ranked")
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_base"),
    )
    in_part = Window.partitionBy("_part").orderBy("_seq")
    ranked = ranked.withColumn("_local", F.row_number().over(in_part))
    return ranked.join(sizes, "_part").withColumn(out, (F.col("_base") + F.col("_local")).cast("long")).drop(
        "_part", "_seq", "_base", "_local"
    )
