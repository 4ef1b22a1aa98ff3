"""Reply formats, Retry-After and the deciding attempt of a batch."""

import datetime as dt

from pyspark.sql import functions as F

from rowfreight.operators import acks as A
from rowfreight.plans.reporting import batch_rows, decided_batches

RECEIPTS = "receipt_id bigint, job_id string, run_id string, batch_number bigint, attempt int, record_indexes array<bigint>, http_status int, retry_after string, reply_body string, transport_error string, sent_at timestamp"
T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _r(rid, batch, attempt, idx, status, body=None, retry=None):
    return (rid, "j", "r", batch, attempt, idx, status, retry, body, None, T + dt.timedelta(seconds=rid))


def test_formats_and_counts(spark):
    rows = [
        _r(1, 1, 1, [10, 11, 12], 200, '{"results": [{"status": "success"}, {"status": "failed", "error": "bad"}, {"index": 9}]}'),
        _r(2, 2, 1, [20, 21, 22], 201, '{"created": 2, "failed": 9, "errors": [{"index": 1, "id": "x", "error": "dup"}]}'),
        _r(3, 3, 1, [30, 31], 200, "OK"),
        _r(4, 4, 1, [40], 200, '{"message": "fine"}'),
        _r(5, 5, 1, [50, 51], 429, None, " 60 "),
        _r(6, 5, 2, [50, 51], 503, None, "Tue, 03 Mar 2026 10:15:00 GMT"),
        _r(7, 6, 1, [60, 61], 200, '{"results": [{"status": "ok"}]}'),  # fewer results than records
        _r(7, 6, 1, [60, 61], 200, '{"results": [{"status": "ok"}]}'),  # a stored copy
    ]
    df = A.distinct_receipts(spark.createDataFrame(rows, RECEIPTS))
    summary = {r.batch_number: (r.total, r.success, r.failed, r.complete) for r in batch_rows(decided_batches(df)).collect()}
    assert summary == {1: (3, 2, 1, False), 2: (3, 2, 1, False), 3: (2, 2, 0, True), 4: (1, 1, 0, True),
                       5: (2, 0, 2, False), 6: (2, 0, 1, False)}
    fails = A.failures(A.with_reply(A.deciding_attempts(df))).collect()
    got = sorted((r.batch_number, r.position, r.record_index, r.error) for r in fails)
    assert got == [(1, 1, 11, "bad"), (2, 1, 21, "dup"), (5, 0, 50, "Batch failed: 503"),
                   (5, 1, 51, "Batch failed: 503"), (6, 0, 60, "Unknown error")]
    ra = df.select("receipt_id", A.retry_after_secs(F.col("retry_after")).alias("s")).collect()
    assert {r.receipt_id: r.s for r in ra if r.receipt_id in (5, 6)} == {5: 60, 6: None}
    classes = {r.receipt_id: r.c for r in df.select("receipt_id", A.response_class(F.col("http_status")).alias("c")).collect()}
    assert classes[5] == "rate_limited" and classes[6] == "retryable" and classes[1] == "ok"


def test_replies_that_repeat_a_key_and_positions_out_of_range(spark):
    # Invented replies: a repeated key counts by its last value, a position far outside gives no record.
    rows = [
        _r(1, 1, 1, [10, 11], 200, '{"results": [{"status": "success", "status": "failed", "error": "late"}, {}]}'),
        _r(2, 2, 1, [20, 21], 200, '{"created": 1, "errors": [{"index": 3000000000, "error": "far"}]}'),
    ]
    df = spark.createDataFrame(rows, RECEIPTS)
    summary = {r.batch_number: (r.success, r.failed) for r in batch_rows(decided_batches(df)).collect()}
    assert summary == {1: (1, 1), 2: (1, 1)}
    fails = A.failures(A.with_reply(A.deciding_attempts(df))).collect()
    assert sorted((r.batch_number, r.record_index, r.error) for r in fails) == [(1, 10, "late"), (2, None, "far")]
