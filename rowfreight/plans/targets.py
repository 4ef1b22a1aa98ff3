"""What the migrated records become in their targets: keyed snapshots kept
current by incremental jobs, and records of several sources merged by email."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.operators.sync import KEY_EXISTS, MISSING_KEY, blank_key
from rowfreight.plans.migrate import Inputs, csv_job_records, rest_mapped, valid_jobs
from rowfreight.session import config_side, materialize, scratch_path

EMPTY_TEXTS = ["", "[]", "{}"]


@dataclass
class SyncedTargets:
    """The targets after a sync, the records it set aside, and its counts per job."""

    snapshot: DataFrame
    rejected: DataFrame
    counts: DataFrame

    def write(self, folder: str) -> None:
        """Write all three as new tables; a folder that holds a sync already is refused."""
        for name in ("rejected", "counts", "snapshot"):
            getattr(self, name).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")


def synced_targets(inp: Inputs) -> SyncedTargets:
    """Accepted records of the incremental CSV jobs applied by sync key, as their files landed.

    Rule ``update`` keeps a key's last record, ``skip`` and ``error`` its first;
    under ``error`` each later record is rejected.
    """
    keyed = inp.jobs.where((F.col("sync_mode") == "incremental") & F.col("sync_key").isNotNull()).select(
        "job_id", F.col("sync_key").alias("key_field"), F.coalesce("on_conflict", F.lit("skip")).alias("rule")
    )
    landed = inp.table("csv_lines").groupBy(F.col("file_path").alias("source_file")).agg(
        F.min("landed_at").alias("landed_at")
    )
    records = csv_job_records(inp).where(F.col("outcome") == "batched").join(config_side(keyed), "job_id")
    records = records.join(landed, "source_file").select(
        "job_id",
        "rule",
        F.try_element_at("rec", F.col("key_field")).alias("sync_key"),
        F.struct("landed_at", "record_index").alias("applied"),
        "mapped",
    )
    records = materialize(records, "keyed-records")
    usable = records.where(~blank_key(F.col("sync_key")))
    kept = F.struct("applied", "mapped")
    per_key = usable.groupBy("job_id", "rule", "sync_key").agg(
        F.min_by(kept, "applied").alias("_first"), F.max_by(kept, "applied").alias("_last"), F.count(F.lit(1)).alias("records")
    )
    winner = F.when(F.col("rule") == "update", F.col("_last")).otherwise(F.col("_first"))
    targets = materialize(
        per_key.select("job_id", "rule", "sync_key", winner.alias("_kept"), "records"), "synced-targets"
    )
    snapshot = targets.select(
        "job_id",
        "sync_key",
        F.col("_kept.applied.record_index").alias("record_index"),
        F.col("_kept.mapped").alias("mapped"),
        "records",
    )
    first = snapshot.select("job_id", "record_index")
    existing = usable.where(F.col("rule") == "error").select(
        "job_id", F.col("applied.record_index").alias("record_index"), "sync_key", F.lit(KEY_EXISTS).alias("reason")
    )
    keyless = records.where(blank_key(F.col("sync_key"))).select(
        "job_id", F.col("applied.record_index").alias("record_index"), "sync_key", F.lit(MISSING_KEY).alias("reason")
    )
    rejected = existing.join(first, ["job_id", "record_index"], "left_anti").unionByName(keyless)
    later = F.sum(F.col("records") - 1)
    counts = targets.groupBy("job_id", "rule").agg(F.count(F.lit(1)).alias("inserted"), later.alias("_later"))
    refused = rejected.groupBy("job_id").agg(F.count(F.lit(1)).alias("rejected"))
    counts = counts.join(refused, "job_id", "full_outer").select(
        "job_id",
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        *[
            F.when(F.col("rule") == rule, F.col("_later")).otherwise(0).alias(name)
            for rule, name in (("update", "updated"), ("skip", "skipped"))
        ],
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )
    return SyncedTargets(snapshot, rejected, counts)


def sync_csv_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every incremental CSV job's target after all its files: one row per job and key.

    The snapshot, the rejected records and the counts are written below the
    checkpoint folder; the result is the written snapshot.
    """
    out = scratch_path(spark, "targets")
    synced_targets(Inputs(spark, folder)).write(out)
    return spark.read.parquet(f"{out}/snapshot.parquet")


def merged_by_email(records: DataFrame) -> DataFrame:
    """Records (target_entity, job_id, record_index, mapped) merged per entity and email address.

    Addresses are compared without outer white space and in lower case. Each
    field comes from the first record, by job and index, that fills it.
    """
    email = F.lower(F.regexp_replace(F.try_element_at("mapped", F.lit("email")), "^\\s+|\\s+$", ""))
    keys = ["target_entity", "email"]
    records = records.withColumn("email", email).where(F.col("email") != "")
    people = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("job_id")).alias("jobs")
    )
    fields = records.select(*keys, "job_id", "record_index", F.explode("mapped").alias("field", "value"))
    fields = fields.where(F.col("value").isNotNull() & ~F.col("value").isin(EMPTY_TEXTS))
    fields = fields.groupBy(*keys, "field").agg(F.min_by("value", F.struct("job_id", "record_index")).alias("value"))
    merged = fields.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("merged"))
    return people.join(merged, keys)


def consolidate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of all CSV and REST jobs, one per target entity and email address."""
    inp = Inputs(spark, folder, element_texts=True)
    cols = ["job_id", "record_index", "mapped"]
    csv = csv_job_records(inp).where(F.col("error").isNull()).select(*cols)
    rest = rest_mapped(inp).where(F.col("error").isNull()).join(config_side(valid_jobs(inp, "restapi")), "job_id")
    records = materialize(csv.unionByName(rest.select(*cols)), "accepted-records")
    return merged_by_email(records.join(config_side(inp.jobs.select("job_id", "target_entity")), "job_id"))
