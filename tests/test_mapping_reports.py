"""Every report on parsing and mapping, over two small jobs made up for the test."""

import datetime as dt

import pytest

from rowfreight.plans import migrate
from rowfreight.sources import csv_files

DAY = dt.datetime(2026, 1, 5)
CSV_TEXT = """email,name,password_hash,age
a@x.org,Ann,h1,30
b@x.org,,h2,
c@x.org,Cy
d@x.org,Di,h4,41"""
HEADERLESS_TEXT = """u1;blue
u2;red"""
# Keys out of order, a key with a dot beside a nested object, and a repeated key.
API_BODY = """{"items": [
  {"id": 1, "name": "Ann", "company": {"name": "Zed", "city": {"zip": "9", "at": [1, {"b": 1, "a": 2}]}}},
  {"id": 2, "name": "Bo", "company.name": {"y": 1.50, "x": null}, "company": {"name": "Other"}},
  {"id": 3, "id": 4, "name": "Cy"},
  {"id": 5, "company": {}}
]}"""


@pytest.fixture(scope="module")
def folder(spark, small, tmp_path_factory):
    """The two jobs and their sources in the service's own table shapes."""
    out = tmp_path_factory.mktemp("two-jobs")

    def store(name, rows):
        schema = spark.read.parquet(f"{small}/{name}.parquet").schema
        full = [tuple(r.get(c) for c in schema.names) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{out}/{name}.parquet")

    job = {"created_at": DAY, "batch_size": 2}
    store("jobs", [
        job | {"job_id": "people", "job_name": "People", "source_type": "csv", "target_entity": "person", "unmapped_fields": "warn"},
        job | {"job_id": "plain", "job_name": "Plain", "source_type": "csv", "target_entity": "item", "delimiter": ";",
               "has_header": False, "skip_rows": 1},
        job | {"job_id": "api", "job_name": "Api", "source_type": "restapi", "paging": "none", "target_entity": "org"},
    ])
    maps = [
        ("people", 1, "email", "email", True, None), ("people", 2, "name", "full_name", False, "nobody"),
        ("people", 3, "password_hash", "password_hash", False, None), ("people", 4, "phone", "phone", False, "none"),
        ("plain", 1, "column_9", "x", False, None),
        ("api", 1, "id", "external_id", True, None), ("api", 2, "name", "name", True, None),
        ("api", 3, "company", "company", False, None), ("api", 4, "company.name", "org", False, "-"),
        ("api", 5, "company.city", "place", False, None),
    ]
    names = ["job_id", "position", "source_field", "target_field", "required", "default_value"]
    store("field_maps", [dict(zip(names, m)) for m in maps])
    store("csv_lines", [
        {"job_id": j, "file_path": f"{j}/1.csv", "landed_at": DAY, "line_no": n, "line": line}
        for j, text in (("people", CSV_TEXT), ("plain", HEADERLESS_TEXT))
        for n, line in enumerate(text.split("\n"), 1)
    ])
    store("api_pages", [{"page_id": 1, "job_id": "api", "chain_id": "c1", "request_seq": 1, "http_status": 200,
                         "content_type": "application/json", "body": API_BODY, "fetched_at": DAY}])
    return str(out)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _of(df, job, column):
    return {r.record_index: r[column] for r in df.collect() if r.job_id == job}


COMPANY = '{"name":"Zed","city":{"zip":"9","at":[1,{"b":1,"a":2}]}}'


def test_nested_values_keep_their_key_order(spark, folder):
    df = migrate.map_fields(spark, folder)
    assert _of(df, "api", "error") == {0: None, 1: None, 2: "Duplicate key in object", 3: "Missing required field: name"}
    mapped = _of(df, "api", "mapped")
    assert mapped[0] == {"external_id": "1", "name": "Ann", "company": COMPANY, "org": "-", "place": None}
    assert mapped[1] == {"external_id": "2", "name": "Bo", "company": '{"name":"Other"}', "org": '{"y":1.5,"x":null}', "place": None}


def test_dotted_sources(spark, folder):
    got = {(r.record_index, r.source_field): (r.resolved_by, r.value) for r in migrate.map_nested_fields(spark, folder).collect()}
    assert got == {
        (0, "company.name"): ("path", "Zed"),
        (0, "company.city"): ("path", '{"zip":"9","at":[1,{"b":1,"a":2}]}'),
        (1, "company.name"): ("literal", '{"y":1.5,"x":null}'),
        (1, "company.city"): ("absent", None),
        (2, "company.name"): ("absent", None),
        (2, "company.city"): ("absent", None),
        (3, "company.name"): ("absent", None),
        (3, "company.city"): ("absent", None),
    }


def test_kept_and_removed_fields(spark, folder):
    kept = migrate.keep_fields(spark, folder, ["email", "place", "Email"])
    assert _of(kept, "people", "fields") == {0: {"email": "a@x.org"}, 1: {"email": "b@x.org"}, 3: {"email": "d@x.org"}}
    assert _of(kept, "api", "fields") == {0: {"place": None}, 1: {"place": None}}
    left = _of(migrate.remove_fields(spark, folder, ["password_hash", "EMAIL"]), "people", "fields")
    assert left[1] == {"email": "b@x.org", "full_name": "nobody", "phone": "none"}


def test_transform_chain(spark, folder):
    rows = {(r.job_id, r.record_index): r for r in migrate.transform_chain(spark, folder).collect()}
    assert rows["people", 0].fields == {"email": "a@x.org", "full_name": "Ann", "phone": "none"}
    assert rows["people", 0].job_ok and not rows["api", 0].job_ok
    assert (rows["api", 2].fields, rows["api", 2].error) == (None, "Duplicate key in object")


def test_defaults_and_missing_fields(spark, folder):
    assert _rows(migrate.fill_defaults(spark, folder)) == sorted([
        ("people", 1, 2, "full_name", "empty", "nobody"),
        *[("people", i, 4, "phone", "absent", "none") for i in (0, 1, 3)],
        ("api", 0, 4, "org", "absent", "-"),
    ], key=repr)
    missing = [r for r in _rows(migrate.require_fields(spark, folder))]
    assert missing == [("api", 3, "name", "Missing required field: name")]


def test_unmapped_fields(spark, folder):
    got = [r for r in _rows(migrate.unmapped_fields(spark, folder)) if r[0] == "people"]
    assert got == [("people", "age", 3, "warn", 0)]


def test_batches_and_rejects(spark, folder):
    got = {(r.job_id, r.batch_number): (r.records, r.record_indexes) for r in migrate.batch_records(spark, folder).collect()}
    assert got == {("people", 1): (2, [0, 1]), ("people", 2): (1, [3]), ("plain", 1): (1, [0])}
    rejects = migrate.split_rejects(spark, folder).collect()
    assert [(r.job_id, r.record_index, r.source_file, r.source_line) for r in rejects] == [("people", 2, "people/1.csv", 4)]


def test_file_reports(spark, folder):
    assert _rows(csv_files.csv_headerless(spark, folder)) == [("plain", "plain/1.csv", ["col_0", "col_1"], 2, 0)]
    assert _rows(csv_files.csv_skip_rows(spark, folder)) == [
        ("people", "people/1.csv", 4, 0, 4, 1), ("plain", "plain/1.csv", 2, 1, 1, 2)]
    assert _rows(csv_files.csv_malformed(spark, folder)) == [
        ("people", "people/1.csv", 4, 4, 4, 2, "Malformed row: expected 4 fields, found 2")]
