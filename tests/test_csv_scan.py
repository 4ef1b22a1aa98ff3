"""The line scan against a character-by-character reading of the same files."""

import pytest
from pyspark.sql import functions as F

from csv_oracle import fields_of, scan_file
from rowfreight.sources.csv_lines import csv_settings, parse_csv_lines

JOB_COLS = "job_id string, source_type string, delimiter string, quote_char string, has_header boolean, skip_rows int"

# Small invented files covering the awkward cases of delimited text.
FILES = {
    ("j1", "a/2026-01-01/f1.csv"): [
        "﻿id,name,note\r",
        '1,"Smith, Jo","said ""hi"""\r',
        '2,"multi\r',
        'line\r',
        'note",x\r',
        "\r",
        "3,  padded  ,\r",
        "4,short\r",
        "5,a,b,c\r",
        '6,"",""\r',
        '7,"tail"junk,z\r',
    ],
    ("j1", "a/2026-01-02/f2.csv"): ["id,name,note"],
    ("j2", "b/f1.tsv"): ["Mã KH\tHọ và tên\tMã KH", "K1\tAn\tK1b", "K2\t\"Bình\tX\"\tK2b", "", ""],
    ("j3", "c/f1.csv"): ["BANNER", "skip me", "x;y", "1;2", "'a;b';'it''s'", "'open", "", "still open'", "3;4"],
    ("j4", "d/f1.csv"): ['"never closed', "a,b", "c"],
    ("j5", "e/f1.csv"): ["v1|v2|v3", "1|2|3", "4|5"],
}
JOBS = [
    ("j1", "csv", None, None, None, None),
    ("j2", "csv", "\t", '"', True, 0),
    ("j3", "csv", ";;", "''", True, 2),
    ("j4", "csv", ",", '"', True, 0),
    ("j5", "csv", "|", '"', False, 1),
]


def _lines(spark):
    rows = []
    for (job, path), lines in FILES.items():
        for i, text in enumerate(lines, 1):
            rows.append((job, path, i, text))
    # A stored copy of one line must be read once.
    rows.append(("j1", "a/2026-01-01/f1.csv", 2, FILES[("j1", "a/2026-01-01/f1.csv")][1]))
    return spark.createDataFrame(rows, "job_id string, file_path string, line_no bigint, line string").withColumn(
        "landed_at", F.current_timestamp()
    )


def _expected():
    settings = {
        "j1": (",", '"', True, 0),
        "j2": ("\t", '"', True, 0),
        "j3": (";", "'", True, 2),
        "j4": (",", '"', True, 0),
        "j5": ("|", '"', False, 1),
    }
    exp = {}
    for (job, path), lines in FILES.items():
        d, q, hh, skip = settings[job]
        names, width, recs = scan_file(list(enumerate(lines, 1)), d, q, hh, skip)
        for no, cells, kept in recs:
            mal = len(cells) != width
            exp[(path, no)] = (cells, kept, mal, None if mal else fields_of(names, cells))
    return exp


@pytest.mark.parametrize("chunk", [1, 2, 3, 1 << 20])
def test_scan_matches_character_reading(spark, chunk):
    jobs = spark.createDataFrame(JOBS, JOB_COLS)
    p = parse_csv_lines(_lines(spark), jobs, chunk_lines=chunk, keep_lineage=True)
    got = {(r.file_path, r.record_no): r for r in p.records.collect()}
    exp = _expected()
    assert set(got) == set(exp)
    for k, (cells, kept, mal, fields) in exp.items():
        g = got[k]
        assert list(g.cells) == cells, k
        assert g.kept == kept and g.malformed == mal, k
        assert (None if g.fields is None else dict(g.fields)) == fields, k


def test_lineage_is_dense_per_job(spark):
    jobs = spark.createDataFrame(JOBS, JOB_COLS)
    p = parse_csv_lines(_lines(spark), jobs, chunk_lines=2, keep_lineage=True)
    kept = p.records.where("kept").select("job_id", "record_index", "file_path", "record_no").collect()
    by_job = {}
    for r in kept:
        by_job.setdefault(r.job_id, []).append((r.file_path, r.record_no, r.record_index))
    for job, rows in by_job.items():
        rows.sort()
        assert [r[2] for r in rows] == list(range(len(rows))), job


def test_header_only_and_repeated_names(spark):
    jobs = spark.createDataFrame(JOBS, JOB_COLS)
    p = parse_csv_lines(_lines(spark), jobs, keep_lineage=True)
    files = {r.file_path: r for r in p.files.collect()}
    assert files["a/2026-01-02/f2.csv"].n_data == 0
    assert files["b/f1.tsv"].key_names == ["Mã KH", "Họ và tên"]
    rec = p.records.where(F.col("file_path") == "b/f1.tsv").orderBy("record_no").first()
    assert rec.fields["Mã KH"] == "K1b"  # a repeated name keeps its last cell


def test_settings_defaults(spark):
    jobs = spark.createDataFrame(JOBS, JOB_COLS)
    s = {r.job_id: r for r in csv_settings(jobs).collect()}
    assert (s["j1"].delim, s["j1"].quote, s["j1"].has_header, s["j1"].skip_rows) == (",", '"', True, 0)
    assert (s["j3"].delim, s["j3"].quote) == (";", "'")


def test_sample_tables_match_character_reading(spark, small):
    lines = spark.read.parquet(f"{small}/csv_lines.parquet")
    jobs = spark.read.parquet(f"{small}/jobs.parquet")
    p = parse_csv_lines(lines, jobs, chunk_lines=7)
    got = {(r.file_path, r.record_no): (list(r.cells), r.malformed) for r in p.records.collect()}
    settings = {r.job_id: r for r in csv_settings(jobs).collect()}
    files = {}
    for r in lines.collect():
        files.setdefault((r.job_id, r.file_path), {})[r.line_no] = r.line
    exp = {}
    for (job, path), ls in files.items():
        if job not in settings:
            continue
        s = settings[job]
        names, width, recs = scan_file(list(ls.items()), s.delim, s.quote, s.has_header, s.skip_rows)
        for no, cells, _ in recs:
            exp[(path, no)] = (cells, len(cells) != width)
    assert got == exp


def test_utf16_file_decoded_then_scanned(spark, tmp_path):
    from rowfreight.sources.csv_files import read_landed_files

    # An invented export saved in UTF-16 with CRLF line ends and a quoted line feed.
    text = 'Mã KH;Họ và tên\r\nKH1;"An\r\nBình"\r\n\r\nKH2;Chí\r\n'
    (tmp_path / "export.csv").write_bytes(text.encode("utf-16"))
    lines = read_landed_files(spark, str(tmp_path), "UTF-16", "j2")
    jobs = spark.createDataFrame([("j2", "csv", ";", '"', True, 0)], JOB_COLS)
    recs = parse_csv_lines(lines, jobs, keep_lineage=True).records.orderBy("record_no").collect()
    assert [dict(r.fields) for r in recs] == [{"Mã KH": "KH1", "Họ và tên": "An\nBình"}, {"Mã KH": "KH2", "Họ và tên": "Chí"}]
