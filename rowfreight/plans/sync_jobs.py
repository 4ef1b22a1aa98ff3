"""Sync jobs of the contact export into the target, by ``external_id``.

Each ``(spark, folder)`` function reads ``contact_export`` and
``target_records`` from ``folder``; the logic is :mod:`rowfreight.operators.sync`.
Every sync writes a new version of the target, with the rejected rows and counts,
to a store below the checkpoint folder, and its result is read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight import tables
from rowfreight.operators import sync as S
from rowfreight.operators.keyed_target import KeyedTarget
from rowfreight.operators.target_store import TargetStore
from rowfreight.session import scratch_path


def _export(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "contact_export")


def _target(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "target_records")


def synced_store(spark: SparkSession, folder: str, rule: str) -> TargetStore:
    """A store whose first version is the folder's target after its export was applied by ``rule``."""
    store = TargetStore(spark, scratch_path(spark, "target"))
    store.sync(_export(spark, folder), rule, start=_target(spark, folder))
    return store


def sync_full(spark: SparkSession, folder: str) -> DataFrame:
    """The new target is the export as it stands, every row kept unchanged."""
    return synced_store(spark, folder, "full").read().select("row_id", "external_id", *S.VALUE_COLUMNS)


def sync_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Insert export rows with new keys; existing target rows stay untouched."""
    return synced_store(spark, folder, "skip").read()


def sync_update(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert by key, the last export row per key winning."""
    return synced_store(spark, folder, "update").read()


def sync_error(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new keys; reject rows whose key exists or repeats, and go on."""
    actions = synced_store(spark, folder, "error").read("actions")
    return actions.select("row_id", "external_id", F.col("action").alias("result"), "error")


def sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Export keys that are new or changed since the previous target snapshot.

    The snapshot compared with stays in the store as version 1; version 2 has the
    changes applied and is what the next run compares with. Rows are compared only
    in the parts of the target whose digest differs from the export's.
    """
    store = KeyedTarget(spark, scratch_path(spark, "keyed-target"))
    store.load(_target(spark, folder))
    store.update(_export(spark, folder))
    return store.changes()


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One export row per key, the first in export order, with its copy count."""
    return S.dedupe_by_key(_export(spark, folder))


def source_target_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys only in the export, only in the target, equal, or different."""
    return S.source_target_diff(_export(spark, folder), _target(spark, folder))


def sync_key_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the export's sync keys before a sync."""
    return S.key_quality(_export(spark, folder))


def sync_export_job(spark: SparkSession, folder: str, on_conflict: str = "skip") -> DataFrame:
    """The export synced into a new version of the target: what happened to every export row."""
    return synced_store(spark, folder, on_conflict).read("actions").select("row_id", "external_id", "action", "error")


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sync keys per status, with exact row counts (HyperLogLog++)."""
    df = _export(spark, folder).where(F.col("external_id").isNotNull())
    return df.groupBy("status").agg(
        F.approx_count_distinct("external_id", rsd=0.01).cast("double").alias("distinct_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )
