"""The CSV migration against a plain Python reading of files, mapping and batching."""

from pathlib import Path

import pytest

from csv_oracle import fields_of, scan_file
from rowfreight.plans.migrate import Inputs, csv_job_records
from rowfreight.sources.csv_lines import csv_settings


def _python_migration(lines, jobs, field_maps, settings):
    maps = {}
    for m in field_maps:
        maps.setdefault(m.job_id, {})[m.position] = m
    files = {}
    for r in lines:
        files.setdefault((r.job_id, r.file_path), {})[r.line_no] = r.line
    rules = {
        j.job_id: j for j in jobs
    }
    out = {}
    for job_id, s in settings.items():
        j = rules[job_id]
        entries = [maps[job_id][p] for p in sorted(maps.get(job_id, {}))]
        if not j.job_name.strip() or not entries or (j.batch_size is not None and j.batch_size < 1):
            continue
        size = j.batch_size or 100
        policy = j.unmapped_fields or "ignore"
        sources = {m.source_field for m in entries}
        index = 0
        accepted = 0
        for (jid, path) in sorted(k for k in files if k[0] == job_id):
            names, width, recs = scan_file(list(files[(jid, path)].items()), s.delim, s.quote, s.has_header, s.skip_rows)
            for _, cells, kept in recs:
                if not kept:
                    continue
                error = None
                if len(cells) != width:
                    error = f"Malformed row: expected {width} fields, found {len(cells)}"
                else:
                    rec = fields_of(names, cells)
                    unmapped = sorted(set(rec) - sources)
                    if policy == "error" and unmapped:
                        error = "Transformation failed: Unmapped source fields: " + ", ".join(unmapped)
                    else:
                        for m in entries:
                            if m.required and m.default_value is None and m.source_field not in rec:
                                error = "Missing required field: " + m.source_field
                                break
                if error is None:
                    out[(job_id, index)] = ("batched", None, accepted // size + 1)
                    accepted += 1
                else:
                    out[(job_id, index)] = ("rejected", error, None)
                index += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_migration_matches_python(spark, data_root, scale):
    folder = Path(data_root) / scale
    if not folder.exists():
        pytest.skip(f"{folder} is not there")
    inp = Inputs(spark, str(folder))
    got = {(r.job_id, r.record_index): (r.outcome, r.error, r.batch_number)
           for r in csv_job_records(inp).select("job_id", "record_index", "outcome", "error", "batch_number").collect()}
    settings = {r.job_id: r for r in csv_settings(inp.jobs).collect()}
    exp = _python_migration(inp.table("csv_lines").collect(), inp.jobs.collect(), inp.field_maps.collect(), settings)
    assert got == exp


def test_reject_reasons_match_python(spark, small):
    from rowfreight.plans.migrate import reject_reasons

    inp = Inputs(spark, small)
    settings = {r.job_id: r for r in csv_settings(inp.jobs).collect()}
    rows = _python_migration(inp.table("csv_lines").collect(), inp.jobs.collect(), inp.field_maps.collect(), settings)
    exp, totals = {}, {}
    for (job, idx), (outcome, error, _) in rows.items():
        totals[job] = totals.get(job, 0) + 1
        if outcome != "rejected":
            continue
        reason = ("malformed" if error.startswith("Malformed row: ") else
                  "missing_required" if error.startswith("Missing required field: ") else
                  "unmapped" if error.startswith("Transformation failed: Unmapped source fields: ") else "other")
        n, first = exp.get((job, reason), (0, idx))
        exp[(job, reason)] = (n + 1, min(first, idx))
    got = {(r.job_id, r.reason): (r.rejects, r.first_record_index, r.records) for r in reject_reasons(spark, small).collect()}
    assert got == {k: (n, first, totals[k[0]]) for k, (n, first) in exp.items()}
