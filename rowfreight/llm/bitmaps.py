"""Sets of numbers as bitmaps of a fixed size, which may be broadcast whatever the corpus.

A number stands for itself modulo ``SLOTS``, so a set may seem to hold a number
that it does not hold, but never the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27  # bits, 16 MB


def _slot(number: Column) -> Column:
    return number.bitwiseAND(F.lit(SLOTS - 1)) + 1


def number_set(numbers: DataFrame, col: str) -> DataFrame:
    """``bucket, bits``: the numbers in ``col`` as at most 4,096 bitmaps of 4 KB."""
    slot = _slot(F.col(col))
    rows = numbers.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    return rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))


def with_membership(rows: DataFrame, col: str, numbers: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the stored set ``numbers`` seems to hold ``col``."""
    cols, slot = rows.columns, _slot(F.col(col))
    found = rows.select("*", F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
    byte = F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))
    held = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("bit") % 8).cast("int")) == 1
    return found.join(F.broadcast(numbers), "bucket", "left").select(*cols, F.coalesce(held, F.lit(False)).alias(name))
