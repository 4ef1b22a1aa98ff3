"""Landed files decoded into lines in their declared character set.

A file is cut after line feeds into ranges of a few megabytes, each numbered
from its first line, and the ranges are decoded by separate tasks. A line
feed ends every character before it, so a range decodes as it would within the
whole file.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowfreight.session import ship_package

RANGE_BYTES = 8 << 20
BAD_BYTES = "bad_bytes"
UNKNOWN_CHARSET = "unknown_charset"
FILE = ["job_id", "file_path", "landed_at"]
FILE_TYPES = "job_id string, file_path string, landed_at timestamp"
# Python's text encodings that are no character sets.
NO_CHARSETS = {"idna", "punycode", "raw-unicode-escape", "unicode-escape", "utf-8-sig"}


def codec_of(charset: str, content: bytes) -> str | None:
    """The codec for a character set's name; UTF-16 and UTF-32 are big-endian without a byte-order mark."""
    try:
        name = codecs.lookup(charset.strip()).name
        b"a".decode(name, "replace")
    except (LookupError, ValueError):
        return None
    if name in ("utf-16", "utf-32"):
        little = codecs.BOM_UTF16_LE if name == "utf-16" else codecs.BOM_UTF32_LE
        return name + ("-le" if content.startswith(little) else "-be")
    return None if name in NO_CHARSETS else name


def mark_length(content: bytes, codec: str) -> int:
    """Length of the byte-order mark that ``content`` starts with, or 0."""
    try:
        mark = "\ufeff".encode(codec)
    except UnicodeEncodeError:
        return 0
    return len(mark) if content.startswith(mark) else 0


def line_end(content: bytes, feed: bytes, at: int) -> int:
    """The offset after the first whole line feed at or after ``at``."""
    while (at := content.find(feed, at)) >= 0:
        if at % len(feed) == 0:
            return at + len(feed)
        at += 1
    return len(content)


def line_feeds(content: bytes, feed: bytes) -> int:
    if len(feed) == 1:
        return content.count(feed)
    unit = np.dtype(f"u{len(feed)}")
    whole = np.frombuffer(content, unit, len(content) // len(feed))
    return int(np.count_nonzero(whole == np.frombuffer(feed, unit)[0]))


def ranges(content: bytes, codec: str, size: int) -> Iterator[tuple[int, bytes]]:
    """``content`` without its byte-order mark in ranges of whole lines: (number of the first line, bytes)."""
    feed = "\n".encode(codec)
    size = max(size // 4, 1) * 4  # whole units of every character set
    content = content[mark_length(content, codec) :]
    start, line = 0, 1
    while start < len(content):
        end = line_end(content, feed, start + size - len(feed))
        yield line, content[start:end]
        line += line_feeds(content[start:end], feed)
        start = end


def decoded(content: bytes, codec: str) -> tuple[list[str], list[str | None]]:
    """The lines of a range, and for each whether it held invalid bytes, which become U+FFFD."""
    try:
        lines = content.decode(codec).split("\n")
        lines = lines if lines[-1] else lines[:-1]
        return lines, [None] * len(lines)
    except UnicodeDecodeError:
        pass
    feed, start, lines, errors = "\n".encode(codec), 0, [], []
    while start < len(content):
        end = line_end(content, feed, start)
        raw = content[start:end]
        try:
            text, error = raw.decode(codec), None
        except UnicodeDecodeError:
            text, error = raw.decode(codec, "replace"), BAD_BYTES
        lines.append(text.removesuffix("\n"))
        errors.append(error)
        start = end
    return lines, errors


def decoded_lines(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per line of files (job_id, file_path, landed_at, charset, content), numbered from 1.

    Lines end at line feeds; a carriage return stays, and a line feed at the very
    end opens no further line. ``error`` is ``bad_bytes`` for lines with bytes that
    the set does not allow. A file in an unknown set has one row without a line and
    the error ``unknown_charset``. Files that hold no text have none.
    """
    ship_package(files.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file = batch.slice(i, 1)
                content = file["content"][0].as_py()
                codec = codec_of(file["charset"][0].as_py(), content)
                for line, part in ranges(content, codec, range_bytes) if codec else [(None, None)]:
                    found = [pa.array([codec], pa.string()), pa.array([line], pa.int64()), pa.array([part], pa.binary())]
                    yield pa.RecordBatch.from_arrays(
                        [*(file[c] for c in FILE), *found], names=[*FILE, "codec", "first_line", "part"]
                    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                codec, first = row["codec"][0].as_py(), row["first_line"][0].as_py()
                if codec is None:
                    numbers, lines, errors = [None], [None], [UNKNOWN_CHARSET]
                else:
                    lines, errors = decoded(row["part"][0].as_py(), codec)
                    numbers = range(first, first + len(lines))
                same = pa.array(np.zeros(len(lines), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(row[c].take(same) for c in FILE), pa.array(numbers, pa.int64()),
                     pa.array(lines, pa.string()), pa.array(errors, pa.string())],
                    names=[*FILE, "line_no", "line", "error"],
                )

    filled = files.where(F.length("content") > 0).select(*FILE, "charset", "content")
    parts = filled.mapInArrow(cut, f"{FILE_TYPES}, codec string, first_line bigint, part binary")
    spread = parts.repartition("file_path", "first_line")
    return spread.mapInArrow(decode, f"{FILE_TYPES}, line_no bigint, line string, error string")
