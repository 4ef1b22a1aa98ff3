"""A plain Python reading of landed CSV files, used to check the Spark scan.

It walks each file character by character, which is only viable for the
small files built by the tests and the sample tables.
"""

from __future__ import annotations


def file_text(lines: list[tuple[int, str]]) -> str:
    out = []
    for no, line in sorted(lines):
        if line.endswith("\r"):
            line = line[:-1]
        if no == 1 and line.startswith("﻿"):
            line = line[1:]
        out.append(line)
    return "\n".join(out)


def parse_records(text: str, delim: str, quote: str) -> list[list[str]]:
    """Records of one file as lists of raw cell text ('' for empty)."""
    records: list[list[str]] = []
    i, n = 0, len(text)
    while i < n:
        if text[i] == "\n":  # blank line outside quotes
            i += 1
            continue
        cells: list[str] = []
        while True:
            cell = []
            if i < n and text[i] == quote:
                i += 1
                while i < n:
                    c = text[i]
                    if c == quote:
                        if i + 1 < n and text[i + 1] == quote:
                            cell.append(quote)
                            i += 2
                            continue
                        i += 1
                        break
                    cell.append(c)
                    i += 1
                while i < n and text[i] not in (delim, "\n"):
                    cell.append(text[i])
                    i += 1
            else:
                while i < n and text[i] not in (delim, "\n"):
                    cell.append(text[i])
                    i += 1
            cells.append("".join(cell))
            if i < n and text[i] == delim:
                i += 1
                continue
            break
        records.append(cells)
        if i < n and text[i] == "\n":
            i += 1
    return records


def scan_file(lines, delim=",", quote='"', has_header=True, skip_rows=0):
    """(names, width, [(record_no, cells, kept)]) for one file."""
    recs = parse_records(file_text(lines), delim, quote)
    if not recs:
        return None, None, []
    if has_header:
        names = recs[0]
        data = recs[1:]
    else:
        names = [f"col_{i}" for i in range(len(recs[0]))]
        data = recs
    width = len(names)
    out = [(k + 1, cells, k + 1 > skip_rows) for k, cells in enumerate(data)]
    return names, width, out


def fields_of(names, cells):
    m = {}
    for name, value in zip(names, cells):
        m[name] = value if value != "" else None
    return m
