"""Files decoded range by range give the lines that a whole reading gives."""

import re
from datetime import datetime

import pytest

from rowfreight.sources import charsets as C
from rowfreight.sources import csv_files

FILES = "file_path string, job_id string, landed_at timestamp, encoding string, content binary"
NOW = datetime(2026, 1, 1)
TEXT = "name,note\r\nĐỗ Bảo,\n\nਊ ਀,Ā\nZoë 😀"  # made up; some characters hold the byte of a line feed


@pytest.mark.parametrize("size", [1, 8, 20, 1 << 20])
@pytest.mark.parametrize("codec", ["utf-8", "utf-16-le", "utf-16-be", "utf-32-be", "gb18030"])
@pytest.mark.parametrize("end", ["", "\n", "\n\n"])
def test_ranges_join_to_the_whole_text(codec, size, end):
    text = TEXT + end
    parts = list(C.ranges(("\ufeff" + text).encode(codec), codec, size))
    lines = [(first + i, line) for first, part in parts for i, line in enumerate(C.decoded(part, codec)[0])]
    assert lines == list(enumerate(re.sub("\n\\Z", "", text).split("\n"), 1))
    assert len(parts) > 1 or size > 20


@pytest.mark.parametrize(
    "content, charset, lines",
    [
        (b"a\nb\xe2\x82\nc\xff\xfe\n", "UTF-8", [("a", None), ("b\ufffd", "bad_bytes"), ("c\ufffd\ufffd", "bad_bytes")]),
        ("a\ufffd\n".encode(), "utf-8", [("a\ufffd", None)]),
        ("é\nb".encode("utf-16-be"), "UTF-16", [("é", None), ("b", None)]),
        ("é\nb".encode("utf-16-be") + b"\0", "utf-16", [("é", None), ("b\ufffd", "bad_bytes")]),
        (b"\xef\xbb\xbfa", "ISO-8859-1", [("ï»¿a", None)]),
        ("\ufeff\ufeffa".encode(), "Utf-8", [("\ufeffa", None)]),
        (b"\xef\xbb\xbf", "utf-8", []),
        ("Đà".encode("windows-1258", "ignore") + b"\xec", "Windows-1258", [("Đà́", None)]),
    ],
)
def test_marks_byte_order_and_invalid_bytes(content, charset, lines):
    codec = C.codec_of(charset, content)
    parts = list(C.ranges(content, codec, 4))
    assert [found for _, part in parts for found in zip(*C.decoded(part, codec))] == lines


def test_one_file_is_decoded_by_several_tasks(spark):
    text = "".join(f"{i},Đỗ\n" for i in range(3000))
    files = [("big", "j", NOW, "UTF-16", bytearray(text.encode("utf-16"))), ("odd", "j", NOW, "klingon-8", bytearray(b"x")),
             ("none", "j", NOW, None, bytearray(b""))]
    files = csv_files.declared_files(
        spark.createDataFrame(files, FILES), spark.createDataFrame([("j", None)], "job_id string, encoding string")
    )
    rows = C.decoded_lines(files, range_bytes=4096).collect()
    assert {r.file_path for r in rows} == {"big", "odd"}
    assert [(r.line_no, r.line, r.error) for r in rows if r.file_path == "odd"] == [(None, None, "unknown_charset")]
    big = sorted((r.line_no, r.line) for r in rows if r.file_path == "big")
    assert big == list(enumerate(text.split("\n")[:-1], 1))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_landed_files_equal_a_plain_reading(spark, data_root, size):
    folder = f"{data_root.rstrip('/')}/{size}"
    jobs = {r.job_id: r.encoding for r in spark.read.parquet(f"{folder}/jobs.parquet").collect()}
    expected = {}
    for f in spark.read.parquet(f"{folder}/landed_files.parquet").where("length(content) > 0").collect():
        name, data = (f.encoding or jobs.get(f.job_id) or "utf-8").lower(), bytes(f.content)
        if name == "utf-16" and data[:2] not in (b"\xff\xfe", b"\xfe\xff"):
            name = "utf-16-be"
        try:
            text = data.decode(name, "replace").removeprefix("\ufeff")
        except LookupError:
            expected[f.file_path, None] = None
            continue
        expected |= {(f.file_path, n): line for n, line in enumerate(re.sub("\n\\Z", "", text).split("\n"), 1)}
    assert {(r.file_path, r.line_no): r.line for r in csv_files.csv_encoding(spark, folder).collect()} == expected
