"""Field mapping: rename, default, require, and the unmapped-field policy.

A job's mapping is a short list of ``(position, source, target, required,
default)`` entries. It is gathered once per job into arrays (a small config
table, broadcast after a size check) and applied to every record with
higher-order column functions, so the whole mapping is one projection that
stays inside generated code. Reads always come from the original record, so
swapped and one-to-many mappings work.

The same operator serves both record forms: CSV records are
``map<string,string>``, REST records ``map<string,variant>``; only the
emptiness test and the conversion of defaults differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfreight.functions.values import string_is_empty, variant_is_empty, variant_text
from rowfreight.session import config_side

MISSING_REQUIRED = "Missing required field: "
UNMAPPED_REJECT = "Transformation failed: Unmapped source fields: "
DUPLICATE_KEY = "Duplicate key in object"


@dataclass(frozen=True)
class ValueForm:
    """How a record form tests emptiness, turns a default into a value, and prints a value."""

    is_empty: Callable[[Column], Column]
    from_default: Callable[[Column], Column]
    to_text: Callable[[Column], Column]


STRING_FORM = ValueForm(string_is_empty, lambda d: d, lambda v: v)
VARIANT_FORM = ValueForm(variant_is_empty, lambda d: d.cast("variant"), variant_text)


def job_mappings(field_maps: DataFrame) -> DataFrame:
    """One row per job: its mapping entries by position, source names and winning targets."""
    entry = F.struct(
        F.col("position").cast("int").alias("position"),
        F.col("source_field").alias("source"),
        F.col("target_field").alias("target"),
        F.col("required").alias("required"),
        F.col("default_value").alias("default"),
    )
    maps = field_maps.groupBy("job_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(entry))).alias("maps")
    )
    return maps.select(
        "job_id",
        "maps",
        F.array_distinct(F.transform("maps", lambda m: m["source"])).alias("sources"),
        F.filter(
            "maps",
            lambda m: ~F.exists(
                "maps",
                lambda o: (o["target"] == m["target"]) & (o["position"] > m["position"]),
            ),
        ).alias("winners"),
        F.size("maps").cast("long").alias("mapping_count"),
    )


def job_policies(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        "job_id", F.coalesce(F.col("unmapped_fields"), F.lit("ignore")).alias("policy")
    )


def with_mapping_config(records: DataFrame, jobs: DataFrame, field_maps: DataFrame) -> DataFrame:
    """Attach each record's job mapping (jobs without mapping get empty lists)."""
    cfg = job_policies(jobs).join(job_mappings(field_maps), "job_id", "left")
    empty = F.array().cast(
        "array<struct<position:int,source:string,target:string,required:boolean,default:string>>"
    )
    cfg = cfg.select(
        "job_id",
        "policy",
        F.coalesce("maps", empty).alias("maps"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        F.coalesce("winners", empty).alias("winners"),
    )
    return records.join(config_side(cfg), "job_id")


def unmapped_names(rec: Column, sources: Column) -> Column:
    """Sorted distinct field names of a record that no mapping names."""
    return F.array_sort(F.array_except(F.map_keys(rec), sources))


def mapping_error(rec: Column, maps: Column, sources: Column, policy: Column) -> Column:
    """The reject message of a record, or null: unmapped check first, then required."""
    unmapped = unmapped_names(rec, sources)
    unmapped_err = F.when(
        (policy == "error") & (F.size(unmapped) > 0),
        F.concat(F.lit(UNMAPPED_REJECT), F.array_join(unmapped, ", ")),
    )
    missing = F.filter(
        maps,
        lambda m: m["required"]
        & m["default"].isNull()
        & ~F.map_contains_key(rec, m["source"]),
    )
    missing_err = F.when(
        F.size(missing) > 0, F.concat(F.lit(MISSING_REQUIRED), F.get(missing, 0)["source"])
    )
    return F.coalesce(unmapped_err, missing_err)


def mapped_values(rec: Column, winners: Column, form: ValueForm) -> Column:
    """Target name to value for the winning mapping of each target."""

    def value(m):
        default = form.from_default(m["default"])
        v = F.try_element_at(rec, m["source"])
        return (
            F.when(~F.map_contains_key(rec, m["source"]), default)
            .when(form.is_empty(v) & m["default"].isNotNull(), default)
            .otherwise(v)
        )

    return F.map_from_entries(
        F.transform(winners, lambda m: F.struct(m["target"].alias("key"), value(m).alias("value")))
    )


def apply_mapping(
    records: DataFrame,
    jobs: DataFrame,
    field_maps: DataFrame,
    form: ValueForm,
    rec_col: str = "rec",
    pre_error: str | None = None,
) -> DataFrame:
    """Map every record. Adds ``error`` (reject message or null), ``values``
    (mapped target values in the record's own form) and ``mapped`` (their text
    form); both are null for a rejected record.
    """
    df = with_mapping_config(records, jobs, field_maps)
    rec = F.col(rec_col)
    err = mapping_error(rec, F.col("maps"), F.col("sources"), F.col("policy"))
    if pre_error is not None:
        err = F.coalesce(F.col(pre_error), err)
    df = df.withColumn("error", err)
    df = df.withColumn(
        "values", F.when(F.col("error").isNull(), mapped_values(rec, F.col("winners"), form))
    )
    return df.withColumn("mapped", F.transform_values("values", lambda k, v: form.to_text(v)))


def validate_jobs(jobs: DataFrame, field_maps: DataFrame) -> DataFrame:
    """Check each job's settings; ``failed_rule`` names the first rule broken."""
    counts = field_maps.dropDuplicates(["job_id", "position"]).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("mapping_count")
    )
    df = jobs.join(counts, "job_id", "left").withColumn(
        "mapping_count", F.coalesce(F.col("mapping_count"), F.lit(0)).cast("long")
    )
    rule = (
        F.when(~F.coalesce(F.col("job_name"), F.lit("")).rlike("\\S"), F.lit("empty_name"))
        .when(F.col("mapping_count") == 0, F.lit("empty_mapping"))
        .when(~F.col("source_type").isin("csv", "restapi"), F.lit("unsupported_source"))
        .when(F.col("batch_size").isNotNull() & (F.col("batch_size") < 1), F.lit("bad_batch_size"))
        .when(
            (F.col("source_type") == "restapi")
            & (F.col("paging") == "cursor")
            & (F.coalesce(F.col("next_cursor_path"), F.lit("")) == ""),
            F.lit("bad_paging"),
        )
    )
    return df.select(
        "job_id",
        rule.isNull().alias("valid"),
        rule.alias("failed_rule"),
        "mapping_count",
    )


def keep_fields(mapped: Column, keep: list[str]) -> Column:
    """Only the entries whose name is in ``keep`` (exact names); an empty list gives {}."""
    names = F.array(*[F.lit(k) for k in keep]).cast("array<string>")
    return F.map_filter(mapped, lambda k, v: F.array_contains(names, k))


def remove_fields(mapped: Column, remove: list[str]) -> Column:
    """All entries except those named in ``remove`` (exact names)."""
    names = F.array(*[F.lit(k) for k in remove]).cast("array<string>")
    return F.map_filter(mapped, lambda k, v: ~F.array_contains(names, k))
