"""A keyed target rewritten in part: equal to a whole comparison, without a shuffle of the target."""

import pytest
from pyspark.sql import functions as F

from rowfreight import tables
from rowfreight.operators import sync as S
from rowfreight.operators.keyed_target import KeyedTarget
from rowfreight.session import scratch_path

ROW = ", ".join(["external_id string", *(f"{c} string" for c in S.VALUE_COLUMNS)])
VALUES = ["external_id", *S.VALUE_COLUMNS]


def _target(spark, rows):
    return spark.createDataFrame([(k, v, None, "", None, None) for k, v in rows], ROW)


def _export(spark, rows):
    return spark.createDataFrame([(i, k, v, None, "", None, None) for i, (k, v) in enumerate(rows)], f"row_id long, {ROW}")


def _store(spark, **layout):
    return KeyedTarget(spark, scratch_path(spark, "keyed"), **layout)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_changes_and_rows_equal_the_whole_comparison(spark, data_root, size):
    folder = f"{data_root.rstrip('/')}/{size}"
    export, target = tables.read(spark, folder, "contact_export"), tables.read(spark, folder, "target_records")
    store = _store(spark, parts=5, buckets=3)
    assert store.load(target) == 1 and store.update(export) == 2
    assert _sorted(store.changes()) == _sorted(S.sync_changes(export, target))
    assert _sorted(store.read().select(VALUES)) == _sorted(S.sync_update(export, target).select(VALUES))
    assert _sorted(store.read(1).select(VALUES)) == _sorted(target.select(VALUES))
    assert store.rejects().count() == export.where(S.blank_key(F.col("external_id"))).count()


def test_only_parts_with_a_changed_key_are_rewritten(spark):
    store = _store(spark, parts=8, buckets=2)
    rows = [(f"k{i}", "old") for i in range(200)]
    store.load(_target(spark, rows))
    first = {r.part: r.place for r in store.digests().collect()}
    store.update(_export(spark, [("k7", "older"), ("k8", "old"), ("k7", "new"), (" ", "no key")]))
    second = {r.part: r.place for r in store.digests().collect()}
    assert len(first) == 8 and sum(first[p] != second[p] for p in first) == 1
    assert [tuple(r) for r in store.changes().collect()] == [("k7", 2, "changed", ["full_name"])]
    held = {r.external_id: (r.full_name, r.row_id) for r in store.read().collect()}
    assert held == {k: ("new", 2) if k == "k7" else ("old", None) for k, _ in rows}
    assert store.update(_export(spark, [("k7", "new")])) == 3
    assert {r.part: r.place for r in store.digests().collect()} == second and store.changes().count() == 0


def test_null_and_empty_values_have_different_digests(spark):
    store = _store(spark, parts=1, buckets=1)
    columns = [F.lit(None).cast("string").alias(c) if c == "email" else F.lit("").alias(c) for c in S.VALUE_COLUMNS]
    store.load(spark.range(1).select(F.lit("a").alias("external_id"), *columns))
    swapped = [F.lit(None).cast("string").alias(c) if c == "phone" else F.lit("").alias(c) for c in S.VALUE_COLUMNS]
    store.update(spark.range(1).select(F.lit(5).cast("long").alias("row_id"), F.lit("a").alias("external_id"), *swapped))
    assert store.changes().first().changed_columns == ["email", "phone"]


def test_empty_targets_and_exports(spark):
    store = _store(spark, parts=2, buckets=2)
    store.load(_target(spark, []))
    assert store.read().count() == 0
    store.update(_export(spark, []))
    assert store.changes().count() == 0 and store.read().count() == 0
    store.update(_export(spark, [("a", "x"), (None, "y")]))
    assert [r.external_id for r in store.read().collect()] == ["a"] and store.changes().first().change == "new"


def test_the_target_is_not_shuffled(spark):
    store = _store(spark, parts=4, buckets=2)
    store.load(_target(spark, [(f"k{i}", "old") for i in range(50)]))
    old = spark.table(store.table())
    other = _store(spark, parts=4, buckets=2)  # laid out alike, as a staged export is
    other.load(_target(spark, [(f"k{i}", "new") for i in range(60)]))
    staged = spark.table(other.table())
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in settings:
        spark.conf.set(name, "-1")  # as with tables too large to broadcast
    try:
        for plan in (store.changed_rows(staged, old, [0, 1]), store.merged_rows(staged, old, [0, 1])):
            text = plan._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in text and "Exchange" not in text
            assert "PartitionFilters: [part" in text
    finally:
        for name in settings:
            spark.conf.unset(name)
