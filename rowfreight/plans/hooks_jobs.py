"""Worked uses of the extension points on the migration's own records."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.operators import hooks as H
from rowfreight.plans.migrate import Inputs, csv_job_records


def normalize_contact(rec: H.Record) -> H.StepResult:
    """Trim and lower-case an email field; reject a present email without '@'."""
    email = rec.get("email")
    if email is None:
        return H.StepResult(record=rec)
    cleaned = email.strip().lower()
    if "@" not in cleaned:
        return H.StepResult(error=f"Invalid email: {email}")
    out = dict(rec)
    out["email"] = cleaned
    return H.StepResult(record=out)


def custom_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped CSV records passed through a user record step (email clean-up)."""
    recs = csv_job_records(Inputs(spark, folder)).select(
        "job_id", "record_index", F.col("mapped").alias("fields"), "error"
    )
    return H.record_step(recs, normalize_contact)


BATCH_SCHEMA = "job_id string, batch_number bigint, record_index bigint, fields map<string,string>"


def drop_repeated_emails(batch: pd.DataFrame) -> pd.DataFrame:
    """Within one batch keep the first record of each email (records without one stay)."""
    batch = batch.sort_values("record_index")
    emails = batch["fields"].map(lambda m: dict(m).get("email") if m is not None else None)
    keep = emails.isna() | ~emails.duplicated(keep="first")
    return batch[keep][["job_id", "batch_number", "record_index", "fields"]]


def custom_batch_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery batch passed through a user batch step that drops repeated emails."""
    recs = csv_job_records(Inputs(spark, folder)).where(F.col("outcome") == "batched").select(
        "job_id", "batch_number", "record_index", F.col("mapped").alias("fields")
    )
    return H.batch_step(recs, drop_repeated_emails, BATCH_SCHEMA)


def job_settings(spark: SparkSession, settings: dict[str, str]) -> DataFrame:
    """A record source over stored job settings; ``path`` names a Parquet file or folder."""
    if not settings.get("path"):
        raise ValueError("setting 'path' is required")
    return spark.read.parquet(settings["path"]).select(
        "job_id", "job_name", "source_type", "target_entity", F.col("batch_size").cast("int").alias("batch_size")
    )


def custom_source(spark: SparkSession, folder: str) -> DataFrame:
    """Job settings read through a user-supplied record source, with its count estimate."""
    return H.read_source(spark, job_settings, {"path": f"{folder.rstrip('/')}/jobs.parquet"})
