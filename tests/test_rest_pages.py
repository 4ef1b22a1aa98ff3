"""Paging chains and unwrapping on invented stored replies."""

import json

from pyspark.sql import functions as F

from rowfreight.sources import rest_pages as R

PAGES = "page_id bigint, job_id string, chain_id string, request_seq int, offset_param bigint, page_param int, cursor_param string, limit_param int, http_status int, content_type string, body string, fetched_at timestamp"
JOBS = "job_id string, source_type string, paging string, response_path string, next_cursor_path string"


def _objs(a, b):
    return [{"id": i, "name": f"n{i}"} for i in range(a, b)]


def _page(pid, job, chain, seq, body, status=200, limit=2, offset=None, cursor=None):
    return (pid, job, chain, seq, offset, None, cursor, limit, status, "application/json",
            body if isinstance(body, str) else json.dumps(body), None)


def _frames(spark):
    jobs = spark.createDataFrame(
        [("off", "restapi", "offset", "data.items", None), ("cur", "restapi", "cursor", "items", "paging.next"),
         ("auto", "restapi", "none", None, None)],
        JOBS,
    )
    rows = [
        # offset chain ending on an exactly filled page followed by an empty one
        _page(1, "off", "o1", 1, {"data": {"items": _objs(0, 2)}}, offset=0),
        _page(2, "off", "o1", 2, {"data": {"items": _objs(2, 4)}}, offset=2),
        _page(3, "off", "o1", 3, {"data": {"items": []}}, offset=4),
        _page(4, "off", "o1", 4, "not json", status=502, offset=6),  # past the end: ignored
        _page(5, "off", "o1", 2, {"data": {"items": []}}, offset=2),  # a stored repeat: the lower id counts
        # offset chain failing on an over-long page
        _page(6, "off", "o2", 1, {"data": {"items": _objs(0, 3)}}, offset=0),
        # offset chain with a missing key
        _page(7, "off", "o3", 1, {"data": {"rows": []}}, offset=0),
        # cursor chain: a short page does not end it; numeric cursor; ends without next cursor
        _page(8, "cur", "c1", 1, {"items": _objs(0, 1) + [5, None], "paging": {"next": "A"}}),
        _page(9, "cur", "c1", 2, {"items": _objs(1, 3), "paging": {"next": 7}}, cursor="A"),
        _page(10, "cur", "c1", 3, {"items": _objs(3, 4), "paging": {}}, cursor="7"),
        # cursor chain repeating a cursor
        _page(11, "cur", "c2", 1, {"items": _objs(0, 1), "paging": {"next": "X"}}),
        _page(12, "cur", "c2", 2, {"items": _objs(1, 2), "paging": {"next": "X"}}, cursor="X"),
        # automatic unwrap: data is not an array, results is
        _page(13, "auto", "a1", 1, {"data": {"x": 1}, "results": _objs(0, 2)}),
        _page(14, "auto", "a2", 1, "<html>busy</html>", status=429),
    ]
    return spark.createDataFrame(rows, PAGES), jobs


def test_chain_status(spark):
    pages, jobs = _frames(spark)
    got = {r.chain_id: (r.status, r.reason, r.pages_used, r.records, r.ignored_pages)
           for r in R.rest_chain_summary(R.chain_pages(pages, jobs)).collect()}
    assert got == {
        "o1": ("complete", None, 3, 4, 2),
        "o2": ("failed", "page_too_long", 1, 0, 0),
        "o3": ("failed", "no_array", 1, 0, 0),
        "c1": ("complete", None, 3, 4, 0),
        "c2": ("failed", "repeated_cursor", 2, 0, 0),
        "a1": ("complete", None, 1, 2, 0),
        "a2": ("failed", "http_error", 1, 0, 0),
    }


def test_records_are_indexed_per_job(spark):
    pages, jobs = _frames(spark)
    recs = R.indexed_chain_records(R.chain_pages(pages, jobs)).select("job_id", "chain_id", "request_seq", "element_no", "record_index")
    rows = sorted(tuple(r) for r in recs.collect())
    cur = [r for r in rows if r[0] == "cur"]
    assert [(r[2], r[3], r[4]) for r in cur] == [(1, 0, 0), (2, 0, 1), (2, 1, 2), (3, 0, 3)]
    off = [r[4] for r in rows if r[0] == "off"]
    assert sorted(off) == [0, 1, 2, 3]


def test_unwrap_errors_and_auto_keys(spark):
    pages, jobs = _frames(spark)
    up = R.unwrapped_pages(pages, jobs).where(F.col("outcome") == "ok")
    errs = {r.page_id: r.error for r in R.unwrap_path_rows(up).where(F.col("error").isNotNull()).collect()}
    assert errs == {7: "missing_key"}
    auto = R.unwrap_auto_rows(up).collect()
    assert {(r.page_id, r.source_key, r.element_no) for r in auto} == {(13, "results", 0), (13, "results", 1)}


def test_next_cursor_forms(spark):
    pages, jobs = _frames(spark)
    cp = R.chain_pages(pages, jobs).where(F.col("chain_id") == "c1")
    assert {r.request_seq: r.next_cursor for r in cp.collect()} == {1: "A", 2: "7", 3: None}


def test_repeated_keys_keep_the_page_and_flag_the_object(spark):
    jobs = spark.createDataFrame([("auto", "restapi", "none", None, None)], JOBS)
    # Invented reply: the second object repeats a top-level key, the third a nested one.
    body = '[{"id": 1}, {"id": 2, "email": "a@x", "email": "b@x"}, {"id": 3, "c": {"n": 1, "n": 2}}]'
    pages = spark.createDataFrame([_page(1, "auto", "a1", 1, body)], PAGES)
    up = R.unwrapped_pages(pages, jobs)
    assert up.first().outcome == "ok"
    recs = {r.element_no: (r.duplicate_keys, r.keys) for r in R.json_records(up).collect()}
    assert recs == {0: (False, ["id"]), 1: (True, ["email", "id"]), 2: (False, ["c", "id"])}
    vals = {(r.element_no, r.key_name): r.text for r in R.top_level_values(up).select(
        "element_no", "key_name", R.variant_text(F.col("value")).alias("text")).collect()}
    assert vals[(1, "email")] == "b@x"


def test_nested_values_keep_the_order_of_their_source(spark):
    jobs = spark.createDataFrame([("auto", "restapi", "none", None, None)], JOBS)
    # Invented reply: keys out of alphabetical order, white space, a repeated key, a non-object between.
    body = '{"data": [{"z": {"b": 1, "a": "ế"}, "n": 2.50}, 7, {"z": [1], "z": [{"d": 1, "c": []}], "e": ""}]}'
    pages = spark.createDataFrame([_page(1, "auto", "a1", 1, body)], PAGES)
    got = {(r.element_no, r.key_name): r.text for r in R.value_texts(R.unwrapped_pages(pages, jobs)).collect()}
    assert got == {(0, "z"): '{"b":1,"a":"ế"}', (0, "n"): "2.5", (2, "z"): '[{"d":1,"c":[]}]', (2, "e"): ""}


def test_values_of_a_large_page_do_not_carry_the_whole_page(spark):
    jobs = spark.createDataFrame([("auto", "restapi", "none", None, None)], JOBS)
    # Invented reply of 6 MB: with the page's text in every row, its 20,000 rows would take over 100 GB.
    body = json.dumps([{"id": i, "tags": [i], "note": "x" * 600} for i in range(10_000)])
    pages = spark.createDataFrame([_page(1, "auto", "a1", 1, body)], PAGES)
    values = R.value_texts(R.unwrapped_pages(pages, jobs)).where("key_name <> 'note'")
    got = values.agg(F.count("text"), F.sum(F.get_json_object("text", "$[0]").cast("long"))).first()
    assert tuple(got) == (20_000, sum(range(10_000)))


def test_pages_of_a_long_chain_stay_spread(spark):
    _, jobs = _frames(spark)
    rows = [_page(i, "off", "long", i, {"data": {"items": _objs(0, 2)}}, offset=2 * i) for i in range(64)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        pages = R.chain_pages(spark.createDataFrame(rows, PAGES), jobs)
        found = pages.select("fail_reason", "stop", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len({r.task for r in found}) > 1
