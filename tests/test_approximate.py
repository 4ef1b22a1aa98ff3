"""Approximate reports against exact values, within their allowed error."""

import math
from pathlib import Path

import pytest

from rowfreight.plans import reporting, sync_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_keys_within_five_percent(spark, data_root, scale):
    folder = str(Path(data_root) / scale)
    got = {r.status: (r.distinct_estimate, r.rows) for r in sync_jobs.approx_distinct_keys(spark, folder).collect()}
    export = spark.read.parquet(f"{folder}/contact_export.parquet").where("external_id IS NOT NULL").collect()
    exact = {}
    for r in export:
        keys, rows = exact.setdefault(r.status, (set(), [0]))
        keys.add(r.external_id)
        rows[0] += 1
    assert set(got) == set(exact)
    for status, (keys, rows) in exact.items():
        est, n = got[status]
        assert n == rows[0]
        assert abs(est - len(keys)) <= 0.05 * len(keys)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_latency_quantiles_within_rank_error(spark, data_root, scale):
    folder = str(Path(data_root) / scale)
    got = {r.job_id: r for r in reporting.attempt_latency_quantiles(spark, folder).collect()}
    receipts = {r.receipt_id: r for r in spark.read.parquet(f"{folder}/delivery_receipts.parquet").collect()}
    batches = {}
    for r in receipts.values():
        batches.setdefault((r.run_id, r.batch_number), []).append(r)
    lat = {}
    for rows in batches.values():
        first = min(r.sent_at for r in rows)
        decide = sorted(rows, key=lambda r: (-r.attempt, r.receipt_id))[0]
        lat.setdefault(decide.job_id, []).append((decide.sent_at - first).total_seconds())
    assert set(got) == set(lat)
    for job, values in lat.items():
        values.sort()
        n = len(values)
        assert got[job].batches == n
        for q, v in ((0.5, got[job].p50_secs), (0.95, got[job].p95_secs)):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-6 <= v <= hi + 1e-6, (job, q)
