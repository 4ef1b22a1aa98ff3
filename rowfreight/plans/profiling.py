"""Profiles of source fields, read before a mapping is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.operators import mapping as M
from rowfreight.plans.migrate import Inputs
from rowfreight.session import config_side, materialize
from rowfreight.sources import csv_files, rest_pages


def field_profile(values: DataFrame, records: DataFrame, field_maps: DataFrame) -> DataFrame:
    """Per job and field: how often it is present and filled, and its distinct and longest values.

    ``values`` has one row per record and field (``text`` is null when the value
    is empty), ``records`` the records of each job. Equal values are counted
    first, so no field's values meet in one task.
    """
    per_value = values.groupBy("job_id", "field_name", "text").agg(F.count(F.lit(1)).alias("n"))
    per_field = per_value.groupBy("job_id", "field_name").agg(
        F.sum("n").alias("present"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("text").alias("distinct_values"),
        F.max(F.length("text")).alias("max_chars"),
    )
    named = field_maps.select("job_id", F.col("source_field").alias("field_name"), F.lit(True).alias("_named")).distinct()
    return per_field.join(config_side(records), "job_id").join(
        config_side(named), ["job_id", "field_name"], "left"
    ).select(
        "job_id",
        "field_name",
        "records",
        "present",
        "filled",
        "distinct_values",
        "max_chars",
        F.coalesce("_named", F.lit(False)).alias("mapped"),
    )


def profile_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of every CSV and REST source: presence, fill, distinct values, length, and use."""
    inp = Inputs(spark, folder)
    csv = csv_files.scan_records(inp.csv).where(~F.col("malformed"))
    cells = csv.select("job_id", F.explode("fields").alias("field_name", "value")).select(
        "job_id", "field_name", F.when(~M.STRING_FORM.is_empty(F.col("value")), F.col("value")).alias("text")
    )
    pages = rest_pages.unwrapped_pages(inp.table("api_pages"), inp.jobs)
    found = rest_pages.value_texts(pages).select(
        "job_id", F.col("key_name").alias("field_name"), F.when(~F.col("empty"), F.col("text")).alias("text")
    )
    objects = rest_pages.explode_objects(pages.where(F.col("outcome") == "ok"), "job_id").select("job_id")
    records = csv.select("job_id").unionByName(objects).groupBy("job_id").agg(F.count(F.lit(1)).alias("records"))
    return field_profile(cells.unionByName(found), materialize(records, "source-records"), inp.field_maps)
