"""Delivery runs: outcomes against a plain Python reading of the replies, and a stopped run resumed."""

import json

import pytest

from rowfreight import tables
from rowfreight.plans.api_runs import deliver_api_job
from rowfreight.plans.migrate import migrate_api_job, migrate_csv_job

from reply_oracle import fates, walk


def test_api_outcomes_follow_the_recorded_replies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    most = {j.job_id: j.max_retries or 3 for j in tables.read(spark, folder, "jobs").collect()}
    answers = {}
    for r in tables.read(spark, folder, "api_job_replies").collect():
        answers.setdefault(r.idempotency_key, {})[r.reply_no] = r
    want, batches = [], {}
    for r in migrate_api_job(spark, folder).collect():
        if r.outcome == "batched":
            batches.setdefault((r.job_id, r.batch_number), []).append((r.record_index, r.chain_id))
        else:
            want.append((r.job_id, r.chain_id, r.record_index, None, r.outcome, r.error))
    for (job, number), records in batches.items():
        _, reply = walk(answers.get(f"{job}/run-1/{number}", {}), most[job])
        for (i, chain), fate in zip(sorted(records), fates(reply, len(records))):
            want.append((job, chain, i, number, *fate))
    got = [tuple(r) for r in deliver_api_job(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
