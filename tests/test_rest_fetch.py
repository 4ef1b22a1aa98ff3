"""Fetched pages: against a plain Python walk over recorded pages, over an injected transport, and restarted."""

import json
import urllib.parse
from pathlib import Path

import pytest
from test_chains_end_to_end import _array, _cursor
from rowfreight.plans import api_runs
from rowfreight.plans.reporting import tables
from rowfreight.sources import rest_fetch
from rowfreight.sources.rest_fetch import ApiSource


def _walked(job, chain, pages):
    """The requests of one chain, one after another."""
    paging, limit, log, taken, cursor, seen = job.paging or "none", job.page_limit or 100, [], 0, None, set()
    for number in range(1, 10_000):
        sent = (taken if paging == "offset" else None, number if paging == "page" else None, cursor)
        found = [p for p in pages if (p.offset_param, p.page_param, p.cursor_param) == sent]
        if not found:
            return [*log, (job.job_id, chain, number, *sent, None, 0, "failed", "no_reply")]
        page = min(found, key=lambda p: p.page_id)
        reason, n, after, doc = None, 0, None, None
        try:
            doc = json.loads(page.body)
        except (TypeError, ValueError):
            reason = "bad_json"
        if page.http_status is None or not 200 <= page.http_status < 300:
            reason = "http_error"
        if reason is None and (array := _array(job, doc)) is None:
            reason = "no_array"
        if reason is None:
            n = sum(isinstance(x, dict) for x in array)
            after = _cursor(job, doc) if paging == "cursor" else None
            if paging in ("offset", "page") and n > limit:
                reason = "page_too_long"
            elif after is not None and after in seen:
                reason = "repeated_cursor"
        seen.add(after)
        ends = paging == "none" or (n < limit if paging in ("offset", "page") else n == 0 or after is None)
        state = "failed" if reason else "last" if ends else "more"
        log.append((job.job_id, chain, number, *sent, page.page_id, 0 if reason else n, state, reason))
        if state != "more":
            return log
        taken, cursor = taken + n, after


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_match_a_plain_walk(spark, data_root, scale):
    folder = Path(data_root) / scale
    if not folder.exists():
        pytest.skip(f"{folder} is not there")
    from rowfreight.plans.migrate import validate_job_configs

    valid = {r.job_id for r in validate_job_configs(spark, str(folder)).where("valid").collect()}
    jobs = {j.job_id: j for j in tables.read(spark, str(folder), "jobs").collect() if j.source_type == "restapi"}
    chains = {}
    for p in tables.read(spark, str(folder), "api_pages").collect():
        if p.job_id in jobs and p.job_id in valid:
            chains.setdefault((p.job_id, p.chain_id), []).append(p)
    expected = [row for (job, chain), pages in chains.items() for row in _walked(jobs[job], chain, pages)]
    got = [tuple(r) for r in api_runs.fetch_api_job(spark, str(folder)).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


JOBS = "job_id string, source_type string, paging string, response_path string, next_cursor_path string, page_limit int"
SOURCES = {
    "by-offset": ApiSource("https://api.example/offset?fixed=1", headers={"X-Key": "made-up"}, params={"sort": "id"}, rate=1e6),
    "by-page": ApiSource("https://api.example/page", page_param="p", limit_param="size", rate=1e6),
    "by-cursor": ApiSource("https://api.example/cursor", method="POST", body='{"q": 1}', cursor_param="after", rate=1e6),
    "once": ApiSource("https://api.example/once", rate=1e6),
}


@pytest.mark.parametrize(
    "source", [ApiSource(""), ApiSource("ftp://x"), ApiSource("https://x", method="PUT"), ApiSource("https://x", body="a"), ApiSource("https://x", rate=0)]
)
def test_sources_are_checked_before_any_request(source):
    with pytest.raises(ValueError, match="job a"):
        rest_fetch.over_http({"a": source})
