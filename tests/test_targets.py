"""Targets of incremental jobs, merged records and field profiles, against plain Python and hand-written rows."""

import json

import pytest
from pyspark.sql import functions as F
from rowfreight import tables
from rowfreight.plans import profiling
from rowfreight.plans import targets as T
from rowfreight.plans.migrate import Inputs, csv_job_records


def test_synced_targets_apply_records_in_landing_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    inp = Inputs(spark, folder)
    jobs = {j.job_id: j for j in inp.jobs.where("sync_mode = 'incremental' AND sync_key IS NOT NULL").collect()}
    landed = {r.file_path: r.landed_at for r in tables.read(spark, folder, "csv_lines").select("file_path", "landed_at").distinct().collect()}
    rows = csv_job_records(inp).where("outcome = 'batched'").select("job_id", "record_index", "source_file", "rec", "mapped").collect()
    want, counts, keyless = {}, {}, 0
    for r in sorted((r for r in rows if r.job_id in jobs), key=lambda r: (landed[r.source_file], r.record_index)):
        job = jobs[r.job_id]
        key = r.rec.get(job.sync_key)
        if key is None or not key.strip():
            keyless += 1
            continue
        at = (r.job_id, key)
        counts[at] = counts.get(at, 0) + 1
        if at not in want or job.on_conflict == "update":
            want[at] = (r.record_index, r.mapped)
    synced = T.synced_targets(inp)
    got = {(r.job_id, r.sync_key): (r.record_index, r.mapped) for r in synced.snapshot.collect()}
    assert got == want and max(counts.values()) > 1
    assert {(r.job_id, r.sync_key): r.records for r in synced.snapshot.collect()} == counts
    totals = synced.counts.groupBy().sum("inserted", "updated", "skipped", "rejected").first()
    assert totals[0] == len(want) and sum(totals) == sum(counts.values()) + keyless


def test_a_written_sync_is_not_overwritten(spark, tmp_path):
    rows = spark.range(2)
    out = T.SyncedTargets(rows, rows, rows)
    out.write(f"file://{tmp_path}/first")
    with pytest.raises(Exception, match="already exists"):
        out.write(f"file://{tmp_path}/first")


def test_records_merge_by_email_within_an_entity(spark):
    rows = [  # made up for the test
        ("contacts", "b", 0, {"email": " Ann@X.test\t", "name": "Ann B", "city": "Oslo"}),
        ("contacts", "a", 7, {"email": "ann@x.test", "name": "", "tags": "[]"}),
        ("contacts", "a", 9, {"email": "ANN@x.test", "name": "Ann", "tags": None}),
        ("contacts", "a", 3, {"email": " ", "name": "no address"}),
        ("contacts", "a", 4, {"name": "no address either"}),
        ("staff", "c", 0, {"email": "ann@x.test"}),
    ]
    df = spark.createDataFrame(rows, "target_entity string, job_id string, record_index long, mapped map<string,string>")
    got = {(r.target_entity, r.email): (r.records, r.jobs, r.merged) for r in T.merged_by_email(df).collect()}
    assert got == {
        ("contacts", "ann@x.test"): (3, ["a", "b"], {"email": "ann@x.test", "name": "Ann", "city": "Oslo"}),
        ("staff", "ann@x.test"): (1, ["c"], {"email": "ann@x.test"}),
    }


def test_field_profile_counts_presence_fill_and_distinct_values(spark):
    values = [("a", "Email", "x"), ("a", "Email", "x"), ("a", "Email", "năm"), ("a", "email", None), ("a", "Email", None)]
    values = spark.createDataFrame(values, "job_id string, field_name string, text string")
    records = spark.createDataFrame([("a", 6)], "job_id string, records long")
    maps = spark.createDataFrame([("a", "Email"), ("a", "Email"), ("b", "email")], "job_id string, source_field string")
    got = {tuple(r) for r in profiling.field_profile(values, records, maps).collect()}
    assert got == {("a", "Email", 6, 4, 3, 2, 3, True), ("a", "email", 6, 1, 0, 0, None, False)}


def test_a_large_page_is_profiled_field_by_field(spark, small, tmp_path):
    for name in ("jobs", "field_maps", "csv_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    # Made-up reply of 6 MB: with the page's text in every row, its rows would take over 100 GB.
    body = json.dumps([{"id": i, "tags": [i % 7], "note": "x" * 600} for i in range(10_000)])
    reply = {"job_id": F.lit("j-api-accounts-auto"), "http_status": F.lit(200), "body": F.lit(body)}
    page = spark.read.parquet(f"{small}/api_pages.parquet").limit(1).withColumns(reply)
    page.write.parquet(f"{tmp_path}/api_pages.parquet")
    found = profiling.profile_source_fields(spark, str(tmp_path)).where("job_id = 'j-api-accounts-auto'")
    got = {r.field_name: (r.records, r.present, r.filled, r.distinct_values, r.max_chars) for r in found.collect()}
    n = 10_000
    assert got == {"id": (n, n, n, n, 4), "tags": (n, n, n, 7, 3), "note": (n, n, n, 1, 600)}
