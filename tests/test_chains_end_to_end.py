"""Paging chains of the stored replies against a plain Python walk of each chain."""

import json
from pathlib import Path

import pytest

from rowfreight.sources import rest_pages as R


def _walk(path, doc):
    if path == "":
        node = doc
    else:
        node = doc
        for key in path.split("."):
            if not isinstance(node, dict):
                return None, "not_object"
            if key not in node:
                return None, "missing_key"
            node = node[key]
    if not isinstance(node, list):
        return None, "not_array"
    return node, None


def _array(job, doc):
    if job.response_path is not None:
        arr, err = _walk(job.response_path, doc)
        return arr if err is None else None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        for k in ("data", "results", "items"):
            if isinstance(doc.get(k), list):
                return doc[k]
    return None


def _cursor(job, doc):
    node = doc
    for key in (job.next_cursor_path or "").split("."):
        if not isinstance(node, dict) or key not in node:
            return None
        node = node[key]
    if isinstance(node, bool) or node is None:
        return None
    if isinstance(node, str):
        return node
    if isinstance(node, int):
        return str(node)
    if isinstance(node, float):
        return repr(node)
    return None


def _id_text(obj):
    v = obj.get("id")
    if v is None or isinstance(v, bool):
        return None if v is None else str(v).lower()
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, (list, dict)) else repr(v)


def _expected(pages, jobs, records=None):
    by_chain = {}
    for p in pages:
        if p.job_id in jobs:
            by_chain.setdefault(p.chain_id, []).append(p)
    out = {}
    for chain, rows in by_chain.items():
        job = jobs[rows[0].job_id]
        paging = job.paging or "none"
        firsts = {}
        for p in sorted(rows, key=lambda r: (r.request_seq, r.page_id)):
            firsts.setdefault(p.request_seq, p)
        ordered = [firsts[k] for k in sorted(firsts)]
        if paging == "none":
            ordered = ordered[:1]
        used, records_n, reason, seen, taken = 0, 0, None, set(), []
        for p in ordered:
            used += 1
            if p.http_status is None or not 200 <= p.http_status <= 299:
                reason = "http_error"
                break
            try:
                doc = json.loads(p.body)
            except (TypeError, ValueError):
                reason = "bad_json"
                break
            arr = _array(job, doc)
            if arr is None:
                reason = "no_array"
                break
            n = sum(isinstance(x, dict) for x in arr)
            limit = p.limit_param if p.limit_param is not None else 100
            if paging in ("offset", "page") and n > limit:
                reason = "page_too_long"
                break
            nxt = _cursor(job, doc) if paging == "cursor" else None
            if paging == "cursor" and nxt is not None and nxt in seen:
                reason = "repeated_cursor"
                break
            seen.add(nxt)
            records_n += n
            tag = {"offset": p.offset_param, "page": p.page_param, "cursor": p.cursor_param}.get(paging)
            taken += [(paging, chain, p.request_seq, tag, i, _id_text(x)) for i, x in enumerate(arr) if isinstance(x, dict)]
            if paging in ("offset", "page") and n < limit:
                break
            if paging == "cursor" and (n == 0 or nxt is None):
                break
            if paging == "none":
                break
        out[chain] = ("failed" if reason else "complete", reason, used, 0 if reason else records_n, len(rows) - used)
        if records is not None and not reason:
            records.extend(taken)
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_chain_status_matches_python(spark, data_root, scale):
    folder = Path(data_root) / scale
    if not folder.exists():
        pytest.skip(f"{folder} is not there")
    got = {r.chain_id: (r.status, r.reason, r.pages_used, r.records, r.ignored_pages)
           for r in R.rest_chain_status(spark, str(folder)).collect()}
    jobs = {j.job_id: j for j in spark.read.parquet(f"{folder}/jobs.parquet").collect() if j.source_type == "restapi"}
    pages = spark.read.parquet(f"{folder}/api_pages.parquet").collect()
    assert got == _expected(pages, jobs)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_paged_records_match_python(spark, data_root, scale):
    folder = Path(data_root) / scale
    if not folder.exists():
        pytest.skip(f"{folder} is not there")
    jobs = {j.job_id: j for j in spark.read.parquet(f"{folder}/jobs.parquet").collect() if j.source_type == "restapi"}
    pages = spark.read.parquet(f"{folder}/api_pages.parquet").collect()
    exp = []
    _expected(pages, jobs, exp)
    got = []
    for paging, fn, tag in [("offset", R.rest_offset_pages, "source_offset"), ("page", R.rest_numbered_pages, "source_page"),
                            ("cursor", R.rest_cursor_pages, "source_cursor")]:
        got += [(paging, r.chain_id, r.request_seq, r[tag], r.element_no, r.id) for r in fn(spark, str(folder)).collect()]
    exp = [e for e in exp if e[0] != "none"]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def _records_by_chain(pages, jobs):
    """(chain -> list of (request_seq, element_no, object)) for complete chains, and failed chains."""
    complete, failed = {}, {}
    by_chain = {}
    for p in pages:
        if p.job_id in jobs:
            by_chain.setdefault(p.chain_id, []).append(p)
    status = _expected(pages, jobs)
    for chain, rows in by_chain.items():
        st = status[chain]
        if st[0] == "failed":
            failed[chain] = (rows[0].job_id, st[1])
            continue
        firsts = {}
        for p in sorted(rows, key=lambda r: (r.request_seq, r.page_id)):
            firsts.setdefault(p.request_seq, p)
        used = [firsts[k] for k in sorted(firsts)][: st[2]]
        job = jobs[rows[0].job_id]
        recs = []
        for p in used:
            arr = _array(job, json.loads(p.body))
            recs += [(p.request_seq, i, x) for i, x in enumerate(arr) if isinstance(x, dict)]
        complete[chain] = (rows[0].job_id, recs)
    return complete, failed


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_api_migration_matches_python(spark, data_root, scale):
    from rowfreight.plans.migrate import migrate_api_job

    folder = Path(data_root) / scale
    if not folder.exists():
        pytest.skip(f"{folder} is not there")
    all_jobs = {j.job_id: j for j in spark.read.parquet(f"{folder}/jobs.parquet").collect()}
    jobs = {k: j for k, j in all_jobs.items() if j.source_type == "restapi"}
    maps = {}
    for m in spark.read.parquet(f"{folder}/field_maps.parquet").collect():
        maps.setdefault(m.job_id, {})[m.position] = m
    pages = spark.read.parquet(f"{folder}/api_pages.parquet").collect()
    complete, failed = _records_by_chain(pages, jobs)
    exp = []
    for job_id, job in jobs.items():
        entries = [maps[job_id][p] for p in sorted(maps.get(job_id, {}))]
        bad_cursor = job.paging == "cursor" and not job.next_cursor_path
        if not job.job_name.strip() or not entries or (job.batch_size is not None and job.batch_size < 1) or bad_cursor:
            continue
        size, policy = job.batch_size or 100, job.unmapped_fields or "ignore"
        sources = {m.source_field for m in entries}
        index, accepted = 0, 0
        for chain in sorted(c for c, (j, _) in complete.items() if j == job_id):
            for _, _, obj in complete[chain][1]:
                error = None
                unmapped = sorted(set(obj) - sources)
                if policy == "error" and unmapped:
                    error = "Transformation failed: Unmapped source fields: " + ", ".join(unmapped)
                else:
                    for m in entries:
                        if m.required and m.default_value is None and m.source_field not in obj:
                            error = "Missing required field: " + m.source_field
                            break
                if error is None:
                    exp.append((job_id, chain, index, "batched", None, accepted // size + 1))
                    accepted += 1
                else:
                    exp.append((job_id, chain, index, "rejected", error, None))
                index += 1
        exp += [(job_id, c, None, "source_failed", reason, None) for c, (j, reason) in failed.items() if j == job_id]
    got = [tuple(r) for r in migrate_api_job(spark, str(folder)).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
