"""Helpers that number, decode, key and close over rows keep every one of them."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from rowfreight.operators import acks, skew
from rowfreight.operators.ordinals import global_rank
from rowfreight.plans.reporting import ancestor_pairs
from rowfreight.sources.csv_files import read_landed_files


def test_ranks_are_gapless_over_many_wide_rows(spark):
    rows = spark.range(300_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    ranked = global_rank(rows, [F.xxhash64("id"), F.col("id")], "rank")
    found = ranked.agg(F.count("rank"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (300_000, 300_000, 1, 300_000)


@pytest.mark.parametrize("charset", ["UTF-8", "UTF-16"])
def test_blank_lines_stay(spark, tmp_path, charset):
    (tmp_path / "a.csv").write_bytes('a,b\n\n1,"x\n\ny"\n\n'.encode(charset))
    lines = read_landed_files(spark, str(tmp_path), charset, "job").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == list(enumerate(["a,b", "", '1,"x', "", 'y"', ""], 1))


def test_long_chains_of_resumed_runs(spark):
    runs = spark.createDataFrame(
        [(f"r{i}", f"r{i - 1}" if i else None) for i in range(51)], "run_id string, resumed_from string"
    )
    assert ancestor_pairs(runs).count() == 50 * 51 // 2


def test_replies_with_far_positions(spark):
    # Invented replies of the bulk endpoint.
    bodies = [
        '{"results":[{"status":"failed","error":"no"},{"status":"success"}]}',
        '{"created":1,"errors":[{"index":3000000000,"error":"far"}]}',
    ]
    receipts = spark.createDataFrame(
        [("job", "run", n, 1, [4, 5], 200, b, datetime(2026, 1, 1)) for n, b in enumerate(bodies)],
        "job_id string, run_id string, batch_number long, attempt int, record_indexes array<bigint>, "
        "http_status int, reply_body string, sent_at timestamp",
    )
    read = acks.with_reply(receipts)
    counts = acks.with_counts(read).orderBy("batch_number").collect()
    assert [(r.ack_format, r.success, r.failed) for r in counts] == [("results", 1, 1), ("errors", 1, 1)]
    failed = acks.failures(read).orderBy("batch_number").collect()
    assert [(r.record_index, r.error) for r in failed] == [(4, "no"), (None, "far")]


def test_null_keys_are_spread(spark):
    big = spark.range(2000).withColumn("key", F.lit(None).cast("string"))
    small = spark.createDataFrame([("a", 1)], "key string, value int")
    joined = skew.salted_join(big, small.hint("merge"), ["key"], F.col("id"))
    assert joined.count() == 2000
    salts = joined.select(F.pmod(F.xxhash64("id"), F.lit(skew.SALTS))).distinct().count()
    assert salts > 1 and joined.where("value IS NOT NULL").count() == 0
