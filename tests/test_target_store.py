"""Versions of a sync target: whole, numbered, and unchanged by a repeated sync."""

import pytest
from pyspark.sql import DataFrameWriter

from rowfreight.operators.sync import VALUE_COLUMNS
from rowfreight.operators.target_store import TargetStore
from rowfreight.session import scratch_path

ROW = ", ".join(["external_id string", *(f"{c} string" for c in VALUE_COLUMNS)])


def _rows(spark, names):
    return spark.createDataFrame([(k, n, None, None, None, None) for k, n in names], ROW)


def _export(spark, names):
    rows = [(i, k, n, None, None, None, None) for i, (k, n) in enumerate(names)]
    return spark.createDataFrame(rows, f"row_id long, {ROW}")


def _held(store, version=None):
    return sorted((r.external_id or "", r.full_name) for r in store.read("rows", version).collect())


EXPORT = [("a", "new a"), ("b", "first b"), ("b", "last b"), (None, "no key")]


@pytest.mark.parametrize(
    "rule, held, rejected",
    [
        ("full", [("", "no key"), ("a", "new a"), ("b", "first b"), ("b", "last b")], set()),
        ("skip", [("a", "old a"), ("b", "first b"), ("c", "old c")], {3}),
        ("update", [("a", "new a"), ("b", "last b"), ("c", "old c")], {3}),
        ("error", [("a", "old a"), ("b", "first b"), ("c", "old c")], {0, 2, 3}),
    ],
)
def test_a_sync_writes_one_whole_version(spark, rule, held, rejected):
    store = TargetStore(spark, scratch_path(spark, "target"))
    assert store.publish(_rows(spark, [("a", "old a"), ("c", "old c")])) == 1
    assert store.sync(_export(spark, EXPORT), rule) == 2
    assert _held(store) == held and _held(store, 1) == [("a", "old a"), ("c", "old c")]
    assert {r.row_id for r in store.rejects().collect()} == rejected
    assert sum(r.rows for r in store.read("counts").collect()) == len(EXPORT)
    assert store.sync(_export(spark, EXPORT), rule) == 2 and store.versions().count() == 2
    assert TargetStore(spark, store.folder).sync(_export(spark, EXPORT[:1]), rule) == 3


def test_a_cut_off_sync_is_never_seen(spark, monkeypatch):
    store = TargetStore(spark, scratch_path(spark, "target"))
    store.publish(_rows(spark, [("a", "old a")]))
    write = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path.endswith("/counts"):
            raise OSError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(OSError):
        store.sync(_export(spark, EXPORT), "update")
    monkeypatch.undo()
    assert _held(store) == [("a", "old a")]
    assert store.sync(_export(spark, EXPORT), "update") == 2 and len(_held(store)) == 2


def test_the_first_sync_may_start_from_a_target_elsewhere(spark):
    store = TargetStore(spark, scratch_path(spark, "target"))
    start = _rows(spark, [("a", "old a"), ("c", "old c")])
    assert store.sync(_export(spark, EXPORT), "update", start) == 1
    assert _held(store) == [("a", "new a"), ("b", "last b"), ("c", "old c")]
    assert {r.external_id: r.row_id for r in store.read().collect()} == {"a": 0, "b": 2, "c": None}
    later = [("d", "new d")]
    assert store.sync(_export(spark, later), "update", start) == 2  # the store's own version counts now
    assert _held(store) == [("a", "new a"), ("b", "last b"), ("c", "old c"), ("d", "new d")]


def test_an_empty_store_has_no_version(spark):
    with pytest.raises(ValueError, match="holds no version"):
        TargetStore(spark, scratch_path(spark, "target")).read()
