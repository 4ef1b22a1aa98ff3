"""User extension points: record steps, batch steps and record sources.

* A record step is a Python function from a record (``dict[str, str|None]``)
  to a record or an error message. It runs as an Arrow-batched pandas UDF
  and joins the transform chain's ``_error`` convention: a record that
  already failed is not passed to it, and its first error is kept.
* A batch step is a function over one whole delivery batch (a pandas
  DataFrame of its records) that may return more or fewer records. It runs
  with ``applyInPandas`` grouped by ``(job_id, batch_number)``, so each group
  is bounded by the batch size.
* A record source is a function that checks its settings and returns a
  DataFrame, so files and folders are read by Spark's own tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.session import ship_package

Record = dict[str, "str | None"]


@dataclass(frozen=True)
class StepResult:
    record: Record | None = None
    error: str | None = None


RecordFn = Callable[[Record], StepResult]


def record_step(df: DataFrame, fn: RecordFn, fields: str = "fields", error: str = "error") -> DataFrame:
    """Apply a user record function to ``fields`` (map<string,string>) of every
    record that has no ``error`` yet; a returned error ends that record."""
    ship_package(df.sparkSession)

    @F.pandas_udf("struct<fields: map<string,string>, error: string>")
    def run(maps: pd.Series, errors: pd.Series) -> pd.DataFrame:
        out_fields, out_errors = [], []
        for m, e in zip(maps, errors):
            if e is not None or m is None:
                out_fields.append(None if e is not None else m)
                out_errors.append(e)
                continue
            rec = dict(m)
            try:
                res = fn(rec)
            except Exception as exc:  # a failing user function rejects the record, not the job
                res = StepResult(error=f"Transformation failed: {exc}")
            out_fields.append(None if res.error is not None else res.record)
            out_errors.append(res.error)
        return pd.DataFrame({"fields": out_fields, "error": out_errors})

    res = run(F.col(fields), F.col(error))
    return df.withColumn("_step", res).select(
        *[c for c in df.columns if c not in (fields, error)],
        F.col("_step.fields").alias(fields),
        F.col("_step.error").alias(error),
    )


def batch_step(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str, keys: tuple[str, ...] = ("job_id", "batch_number")
) -> DataFrame:
    """Apply a user function to each whole batch; it may change the row count."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInPandas(fn, schema)


RecordSource = Callable[[SparkSession, dict[str, str]], DataFrame]


def read_source(spark: SparkSession, source: RecordSource, settings: dict[str, str]) -> DataFrame:
    """The records of a user source, each with the source's record count as ``estimated_count``."""
    records = source(spark, settings)
    return records.withColumn("estimated_count", F.lit(records.count()).cast("long"))
