"""Keyed sync of an export into a target table.

Modes: ``full`` replaces the target; incremental modes match on one key
column and resolve conflicts by ``skip`` (keep the target row), ``update``
(the export row wins, the last one per key) or ``error`` (reject the export
row). Duplicates and blank keys are resolved in export order (``row_id``).

All modes are joins and aggregations by key: the export is reduced to one
row per key with a partial ``min_by``/``max_by`` aggregate before it meets
the target, so a key repeated across a third of the export is combined
map-side rather than shuffled row by row. Results are written as new
snapshots; a snapshot is never written over the path it is read from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowfreight.operators.skew import HOT_KEY_ROWS, salted_join

VALUE_COLUMNS = ["full_name", "email", "department", "phone", "status"]
MISSING_KEY = "Missing sync key"
KEY_EXISTS = "Key exists in target"
DUPLICATE_KEY = "Duplicate key"


def blank_key(key: Column) -> Column:
    """Null or empty after trimming white space."""
    return key.isNull() | (F.regexp_replace(key, "^\\s+|\\s+$", "") == "")


def keyed_export(export: DataFrame, key: str = "external_id") -> DataFrame:
    return export.where(~blank_key(F.col(key)))


def first_per_key(export: DataFrame, key: str = "external_id") -> DataFrame:
    """The export row with the lowest row_id per key, and the key's row count."""
    cols = ["row_id", *VALUE_COLUMNS]
    return export.groupBy(key).agg(
        F.min_by(F.struct(*cols), "row_id").alias("r"), F.count(F.lit(1)).alias("copies")
    ).select(key, "r.*", "copies")


def last_per_key(export: DataFrame, key: str = "external_id") -> DataFrame:
    """The export row with the highest row_id per key."""
    cols = ["row_id", *VALUE_COLUMNS]
    return export.groupBy(key).agg(F.max_by(F.struct(*cols), "row_id").alias("r")).select(key, "r.*")


def target_rows(target: DataFrame, key: str = "external_id") -> DataFrame:
    return target.select(
        key, *VALUE_COLUMNS, F.lit("target").alias("origin"), F.lit(None).cast("long").alias("row_id")
    )


def export_rows(rows: DataFrame, key: str = "external_id") -> DataFrame:
    return rows.select(key, *VALUE_COLUMNS, F.lit("export").alias("origin"), F.col("row_id").cast("long"))


def sync_skip(export: DataFrame, target: DataFrame, key: str = "external_id") -> DataFrame:
    """Target rows unchanged, plus the first export row of every new key."""
    new = first_per_key(keyed_export(export, key), key).join(target.select(key), key, "left_anti")
    return target_rows(target, key).unionByName(export_rows(new, key))


def sync_update(export: DataFrame, target: DataFrame, key: str = "external_id") -> DataFrame:
    """Upsert: the last export row per key replaces or inserts; other target rows stay."""
    winners = last_per_key(keyed_export(export, key), key)
    kept = target.join(winners.select(key), key, "left_anti")
    return target_rows(kept, key).unionByName(export_rows(winners, key))


def export_actions(
    export: DataFrame,
    target: DataFrame,
    on_conflict: str,
    key: str = "external_id",
    hot_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """What happens to every export row under ``on_conflict``: one row per export row.

    The first row of a key is found with a per-key ``min`` (a partial
    aggregate), so no row-level window over a hot key is needed.
    """
    if on_conflict not in ("skip", "update", "error"):
        raise ValueError(f"on_conflict must be skip, update or error, not {on_conflict!r}")
    keyed = keyed_export(export, key)
    firsts = keyed.groupBy(key).agg(F.min("row_id").alias("_first_row"))
    in_target = target.select(key).distinct().withColumn("_in_target", F.lit(True))
    per_key = firsts.join(in_target, key, "left")
    # Placeholder keys can hold a large share of the export: split hot keys.
    df = salted_join(export, per_key, [key], F.col("row_id"), "left", threshold=hot_threshold).withColumn(
        "_in_target", F.coalesce("_in_target", F.lit(False))
    )
    missing = blank_key(F.col(key))
    first = F.col("row_id") == F.col("_first_row")
    later_new = {"skip": "skipped", "update": "updated", "error": "rejected"}[on_conflict]
    existing = {"skip": "skipped", "update": "updated", "error": "rejected"}[on_conflict]
    action = (
        F.when(missing, F.lit("rejected"))
        .when(F.col("_in_target"), F.lit(existing))
        .when(first, F.lit("inserted"))
        .otherwise(F.lit(later_new))
    )
    error = (
        F.when(missing, F.lit(MISSING_KEY))
        .when(F.col("_in_target") & F.lit(on_conflict == "error"), F.lit(KEY_EXISTS))
        .when(~first & F.lit(on_conflict == "error"), F.lit(DUPLICATE_KEY))
    )
    return df.select("*", action.alias("action"), error.alias("error")).drop("_first_row", "_in_target")


def sync_error(export: DataFrame, target: DataFrame, key: str = "external_id") -> tuple[DataFrame, DataFrame]:
    """Rows inserted or rejected under the error rule, and the new target snapshot."""
    acts = export_actions(export, target, "error", key)
    outcome = acts.select(
        "row_id",
        key,
        F.when(F.col("action") == "inserted", F.lit("inserted")).otherwise(F.lit("rejected")).alias("result"),
        "error",
    )
    inserted = acts.where(F.col("action") == "inserted")
    snapshot = target_rows(target, key).unionByName(export_rows(inserted, key))
    return outcome, snapshot


def changed_columns(left: str, right: str) -> Column:
    """Names of the value columns that differ, null-safely and exactly, in column order."""
    return F.filter(
        F.array(
            *[
                F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
                for c in VALUE_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )


def sync_changes(export: DataFrame, previous: DataFrame, key: str = "external_id") -> DataFrame:
    """Export keys that are new or changed against the previous target snapshot."""
    changes = changed_rows(last_per_key(keyed_export(export, key), key), previous, key)
    return changes.select(key, "row_id", "change", "changed_columns")


def changed_rows(latest: DataFrame, previous: DataFrame, key: str = "external_id") -> DataFrame:
    """The rows of ``latest`` (one per key) that ``previous`` lacks or holds with other values."""
    df = latest.alias("e").join(previous.alias("t"), F.col(f"e.{key}") == F.col(f"t.{key}"), "left")
    changed = changed_columns("e", "t")
    is_new = F.col(f"t.{key}").isNull()
    out = df.select(
        "e.*",
        F.when(is_new, F.lit("new")).when(F.size(changed) > 0, F.lit("changed")).alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def dedupe_by_key(export: DataFrame, key: str = "external_id") -> DataFrame:
    """One row per non-null key: the first in export order, with its copy count."""
    firsts = first_per_key(export.where(F.col(key).isNotNull()), key)
    return firsts.select(key, "row_id", *VALUE_COLUMNS, "copies")


def source_target_diff(export: DataFrame, target: DataFrame, key: str = "external_id") -> DataFrame:
    """Keys on either side: only in one, equal, or different (and in which columns)."""
    keyed = keyed_export(export, key)
    latest = keyed.groupBy(key).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), "row_id").alias("v"), F.count(F.lit(1)).alias("export_rows")
    ).select(key, "v.*", "export_rows")
    df = latest.alias("e").join(target.alias("t"), F.col(f"e.{key}") == F.col(f"t.{key}"), "full_outer")
    changed = changed_columns("e", "t")
    state = (
        F.when(F.col(f"t.{key}").isNull(), F.lit("only_export"))
        .when(F.col(f"e.{key}").isNull(), F.lit("only_target"))
        .when(F.size(changed) == 0, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    both = F.col(f"t.{key}").isNotNull() & F.col(f"e.{key}").isNotNull()
    return df.select(
        F.coalesce(F.col(f"e.{key}"), F.col(f"t.{key}")).alias(key),
        state.alias("state"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("differing"),
        F.coalesce(F.col("e.export_rows"), F.lit(0)).cast("long").alias("export_rows"),
    )


def key_quality(export: DataFrame, key: str = "external_id") -> DataFrame:
    """One row profiling the sync keys: nulls, blanks, repeats, case/padding collisions.

    Two partial aggregates: rows per exact key, then keys per folded
    (trimmed, lower-cased) key; the final row sums the folded groups.
    """
    k = F.col(key)
    per_key = export.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_key.withColumn("fold", F.lower(F.regexp_replace(k, "^\\s+|\\s+$", "")))
    per_fold = per_key.groupBy("fold").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(k.isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(k.isNotNull() & (F.col("fold") == ""), F.col("n"))).alias("blank_rows"),
        F.count(k).alias("keys"),
        F.count_if(k.isNotNull() & (F.col("n") > 1)).alias("repeated"),
        F.max(F.when(k.isNotNull(), F.col("n"))).alias("max_n"),
    )
    return per_fold.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("null_rows"), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum("blank_rows"), F.lit(0)).cast("long").alias("blank_keys"),
        F.coalesce(F.sum("keys"), F.lit(0)).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum("repeated"), F.lit(0)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("keys") > 1, F.col("keys"))), F.lit(0)).cast("long").alias(
            "fold_collisions"
        ),
        F.coalesce(F.max("max_n"), F.lit(0)).cast("long").alias("max_copies"),
    )


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a new target snapshot to ``path`` in one job (the caller points
    readers at it afterwards); refuses to write where the input is read."""
    sources = set(df.inputFiles())
    if any(f.startswith(path.rstrip("/") + "/") for f in sources):
        raise ValueError("a snapshot must not be written over the path it is read from")
    df.write.mode("errorifexists").parquet(path)
    return path
