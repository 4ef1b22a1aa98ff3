"""Raw files decoded in their declared character set before they are parsed."""

from datetime import datetime

from rowfreight.sources import csv_files as C

JOBS = "job_id string, source_type string, encoding string, delimiter string, quote_char string, has_header boolean, skip_rows int"
FILES = "file_path string, job_id string, landed_at timestamp, encoding string, content binary"


def test_files_are_decoded_as_declared(spark):
    text = 'name,note\r\nĐỗ Bảo,"one\n\ntwo"\r\n'
    files = [  # made up for the test
        ("own-set", "j", "uTf-16", text.encode("utf-16")),
        ("big-endian", "j", "UTF-16BE", text.encode("utf-16-be")),
        ("job-set", "latin", None, "name\nZoë".encode("latin-1")),
        ("no-set", "plain", None, "﻿name\nZoë\n".encode("utf-8")),
        ("cut", "plain", None, "name\nZoë".encode("utf-8")[:-1]),
        ("unknown", "plain", "klingon-8", b"name\nx"),
        ("not-text", "plain", "hex", b"name\nx"),
        ("empty", "plain", None, b""),
    ]
    files = spark.createDataFrame([(p, j, datetime(2026, 1, 1), e, bytearray(c)) for p, j, e, c in files], FILES)
    jobs = [("j", "csv", None), ("latin", "csv", "ISO-8859-1"), ("plain", "csv", None)]
    jobs = spark.createDataFrame([(*j, None, None, None, None) for j in jobs], JOBS)
    got = {r.file_path: (r.fields, r.damaged, r.error) for r in C.decoded_records(files, jobs).collect()}
    vietnamese = {"name": "Đỗ Bảo", "note": "one\n\ntwo"}
    assert got == {
        "own-set": (vietnamese, False, None),
        "big-endian": (vietnamese, False, None),
        "job-set": ({"name": "Zoë"}, False, None),
        "no-set": ({"name": "Zoë"}, False, None),
        "cut": ({"name": "Zo�"}, True, None),
        "unknown": (None, None, "Unknown character set: klingon-8"),
        "not-text": (None, None, "Unknown character set: hex"),
    }


def test_lines_that_do_not_fit_their_set(spark):
    sets = [("latin", "csv", "iso_8859-1"), ("ascii", "csv", "US-ASCII"), ("windows", "csv", "windows-1258"), ("none", "csv", None)]
    jobs = spark.createDataFrame([(*j, None, None, None, None) for j in sets], JOBS)
    texts = ["name", "Zoë", "Đỗ", "Zo\ufffd"]
    lines = [(j, f"{j}/1", n, t) for j, _, _ in sets for n, t in enumerate(texts, 1)]
    lines = spark.createDataFrame(lines, "job_id string, file_path string, line_no bigint, line string")
    got = {r.job_id: (r.supported, r.replacement_lines, r.unencodable_lines) for r in C.encoding_report(lines, jobs).collect()}
    assert got == {"latin": (True, 1, 2), "ascii": (True, 1, 3), "windows": (False, 1, None), "none": (True, 1, 0)}
