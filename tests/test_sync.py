"""Keyed sync against a plain Python reading of the same rules."""

from rowfreight.operators import sync as S

EXPORT = "row_id bigint, external_id string, full_name string, email string, department string, phone string, status string"
TARGET = "external_id string, full_name string, email string, department string, phone string, status string, updated_at timestamp"

# Invented contacts: repeated keys, blank and null keys, padding, a change to null.
EXPORT_ROWS = [
    (1, "K1", "A", "a@x", "D", None, "active"),
    (2, "K2", "B", "b@x", None, None, None),
    (3, "K1", "A2", "a2@x", "D", None, "lead"),
    (4, None, "N", None, None, None, None),
    (5, "  ", "Blank", None, None, None, None),
    (6, "K3", None, None, None, None, None),
    (7, "K3 ", "Pad", None, None, None, None),
    (8, "K2", "B", "b@x", None, None, None),
]
TARGET_ROWS = [
    ("K2", "B", "b@x", None, None, None, None),
    ("K9", "Z", None, None, None, None, None),
    ("K3", "Old", "o@x", None, None, None, None),
]


def _frames(spark):
    return spark.createDataFrame(EXPORT_ROWS, EXPORT), spark.createDataFrame(TARGET_ROWS, TARGET)


def _keyed():
    return [r for r in EXPORT_ROWS if r[1] is not None and r[1].strip() != ""]


def test_update_matches_rules(spark):
    export, target = _frames(spark)
    got = {r.external_id: (r.origin, r.row_id, r.full_name) for r in S.sync_update(export, target).collect()}
    last = {}
    for r in _keyed():
        last[r[1]] = r
    exp = {k: ("export", r[0], r[2]) for k, r in last.items()}
    for t in TARGET_ROWS:
        exp.setdefault(t[0], ("target", None, t[1]))
    assert got == exp


def test_skip_and_apply_twice(spark):
    export, target = _frames(spark)
    once = S.sync_skip(export, target)
    got = {r.external_id: (r.origin, r.row_id) for r in once.collect()}
    assert got == {"K2": ("target", None), "K9": ("target", None), "K3": ("target", None),
                   "K1": ("export", 1), "K3 ": ("export", 7)}
    twice = S.sync_skip(export, once.drop("origin", "row_id"))
    assert {r.external_id for r in twice.collect()} == set(got)


def test_actions_under_each_rule(spark):
    export, target = _frames(spark)
    for rule, exp in {
        "skip": {1: "inserted", 2: "skipped", 3: "skipped", 4: "rejected", 5: "rejected", 6: "skipped", 7: "inserted", 8: "skipped"},
        "update": {1: "inserted", 2: "updated", 3: "updated", 4: "rejected", 5: "rejected", 6: "updated", 7: "inserted", 8: "updated"},
        "error": {1: "inserted", 2: "rejected", 3: "rejected", 4: "rejected", 5: "rejected", 6: "rejected", 7: "inserted", 8: "rejected"},
    }.items():
        rows = S.export_actions(export, target, rule).collect()
        assert {r.row_id: r.action for r in rows} == exp, rule
    errs = {r.row_id: r.error for r in S.export_actions(export, target, "error").collect()}
    assert errs[2] == "Key exists in target" and errs[3] == "Duplicate key" and errs[4] == "Missing sync key"


def test_changes_diff_and_quality(spark):
    export, target = _frames(spark)
    ch = {r.external_id: (r.change, r.changed_columns) for r in S.sync_changes(export, target).collect()}
    assert ch["K1"] == ("new", []) and ch["K3"][0] == "changed" and "K2" not in ch
    assert ch["K3"][1] == ["full_name", "email"]
    diff = {r.external_id: (r.state, r.export_rows) for r in S.source_target_diff(export, target).collect()}
    assert diff == {"K1": ("only_export", 2), "K2": ("same", 2), "K3": ("different", 1), "K3 ": ("only_export", 1), "K9": ("only_target", 0)}
    q = S.key_quality(export).first()
    assert (q.rows, q.null_keys, q.blank_keys, q.distinct_keys, q.repeated_keys, q.fold_collisions, q.max_copies) == (8, 1, 1, 5, 2, 2, 2)


def test_hot_keys_are_split_without_changing_results(spark):
    export, target = _frames(spark)
    plain = sorted((tuple(r) for r in S.export_actions(export, target, "error").collect()), key=repr)
    salted = sorted((tuple(r) for r in S.export_actions(export, target, "error", hot_threshold=1).collect()), key=repr)
    assert plain == salted
