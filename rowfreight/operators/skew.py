"""Joining many rows to a one-row-per-key table when a few keys are hot.

A plain shuffle join sends every row of a key to one task, so a key that
holds a third of the rows makes one task do a third of the work. Here the
keys with more than ``threshold`` rows are found with a partial aggregate;
there are at most ``rows / threshold`` of them, so that set has a proven
size bound and is broadcast. Rows of hot keys are spread over ``salts``
sub-keys, and only the hot keys' rows of the small table are repeated once
per sub-key. Other keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1 << 20
SALTS = 64


def hot_keys(big: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys of ``big`` with more than ``threshold`` rows (at most rows / threshold keys)."""
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > threshold).select(*keys).withColumn("_hot", F.lit(True))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    spread: Column,
    how: str = "left",
    threshold: int = HOT_KEY_ROWS,
    salts: int = SALTS,
) -> DataFrame:
    """``big`` joined to ``small`` (one row per key) with hot keys split.

    ``spread`` is a per-row value of ``big`` (for example a row id) that
    decides a hot row's sub-key; the result does not depend on it.
    """
    hot = F.broadcast(hot_keys(big, keys, threshold))
    # Rows with a null key match nothing, so any sub-key will do: they are always spread.
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    b = big.join(hot, list(keys), "left").withColumn(
        "_salt", F.when(F.col("_hot") | no_key, F.pmod(F.xxhash64(spread), F.lit(salts))).otherwise(F.lit(0))
    )
    s = small.join(hot, list(keys), "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return b.drop("_hot").join(s.drop("_hot"), [*keys, "_salt"], how).drop("_salt")
