"""Column expressions that read delimited text.

The grammar is the usual one for quoted CSV: a field that starts with the
quote character runs to the next quote that is not doubled; inside it a
doubled quote stands for one quote, and delimiters and line feeds are
literal; characters after the closing quote, up to the next delimiter, are
appended to the field. Any other field runs to the next delimiter.

Everything here is a JVM expression (regular expressions with possessive
loops, so there is no backtracking into a different reading of the text),
built per row from the job's delimiter and quote columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_char(col: Column, default: str) -> Column:
    """First character of a setting; null or empty means ``default``."""
    return F.when(F.coalesce(F.length(col), F.lit(0)) > 0, F.substring(col, 1, 1)).otherwise(
        F.lit(default)
    )


def char_regex(ch: Column) -> Column:
    """A regular-expression atom matching exactly the character ``ch``."""
    return F.concat(F.lit("\\x{"), F.conv(F.ascii(ch).cast("string"), 10, 16), F.lit("}"))


PATTERN_COLUMNS = ["fields_re", "open_re", "inside_re", "close_re", "unquote_re", "split_re"]


def dialect_patterns(delim: Column, quote: Column) -> list[Column]:
    """The regular expressions of one delimiter/quote pair, as named columns.

    They are computed once per job on the small settings table and joined to
    the data, so row expressions refer to them by name.
    """
    d = char_regex(delim)
    q = char_regex(quote)
    quoted_body = F.concat(F.lit("(?:"), q, q, F.lit("|[^"), q, F.lit("])*+"))
    # One field, quoted (possibly unterminated, possibly with a tail) or plain.
    field = F.concat(
        q, quoted_body, F.lit("(?:"), q, F.lit("[^"), d, F.lit("]*)?|[^"), d, F.lit("]*")
    )
    return [
        # Applied to delimiter + text: one match per field, never an empty match.
        F.concat(d, F.lit("("), field, F.lit(")")).alias("fields_re"),
        # A field that opens a quote and never closes it.
        F.concat(F.lit("^"), q, quoted_body, F.lit("\\z")).alias("open_re"),
        # Text that continues an open quoted field to the end of the line.
        F.concat(F.lit("^"), quoted_body, F.lit("\\z")).alias("inside_re"),
        # The part of a line that closes an open quoted field, with its tail.
        F.concat(F.lit("^"), quoted_body, q, F.lit("[^"), d, F.lit("]*")).alias("close_re"),
        F.concat(
            F.lit("(?s)^"), q, F.lit("("), quoted_body, F.lit(")(?:"), q, F.lit("(.*))?")
        ).alias("unquote_re"),
        # The delimiter as a split pattern: escaped with a backslash unless it
        # is a letter or digit (both forms take the JVM's no-regex split path).
        F.when(delim.rlike("^[A-Za-z0-9]$"), delim).otherwise(F.concat(F.lit("\\"), delim)).alias("split_re"),
    ]


class Dialect:
    """Row expressions over the ``delim``/``quote`` columns and the pattern
    columns of :func:`dialect_patterns`."""

    def __init__(self, delim: str = "delim", quote: str = "quote"):
        self.delim = F.col(delim)
        self.quote = F.col(quote)
        self.fields_re = F.col("fields_re")
        self.open_re = F.col("open_re")
        self.inside_re = F.col("inside_re")
        self.close_re = F.col("close_re")
        self.unquote_re = F.col("unquote_re")
        self.split_re = F.col("split_re")

    def has_quote(self, text: Column) -> Column:
        return text.contains(self.quote)

    def raw_fields(self, text: Column) -> Column:
        """The raw (still quoted) fields of ``text`` as an array of strings."""
        return F.regexp_extract_all(F.concat(self.delim, text), self.fields_re, F.lit(1))

    def ends_open_from_start(self, line: Column) -> Column:
        """True when a line read from a record start ends inside a quoted field.

        A line without the quote character never opens one.
        """
        last = F.element_at(self.raw_fields(line), -1)
        return F.when(~self.has_quote(line), F.lit(False)).otherwise(
            (F.length(line) > 0) & F.coalesce(rlike(last, self.open_re), F.lit(False))
        )

    def ends_open_from_inside(self, line: Column) -> Column:
        """True when a line read from inside an open quoted field ends still inside one."""
        rest = F.regexp_replace(line, self.close_re, F.lit(""))
        last_rest = F.element_at(
            F.regexp_extract_all(rest, self.fields_re, F.lit(1)), -1
        )
        return (
            F.when(~self.has_quote(line), F.lit(True))
            .when(rlike(line, self.inside_re), F.lit(True))
            .otherwise((F.length(rest) > 0) & F.coalesce(rlike(last_rest, self.open_re), F.lit(False)))
        )

    def cells(self, text: Column) -> Column:
        """Unquoted cell texts of a record; a record without the quote
        character is a plain split on the delimiter."""
        return F.when(self.has_quote(text), self.cell_values(self.raw_fields(text))).otherwise(
            F.call_function("split", text, self.split_re, F.lit(-1))
        )

    def cell_values(self, raw: Column) -> Column:
        """Unquoted text of every raw field: doubled quotes undone, tail kept."""
        q = self.quote
        pat = self.unquote_re

        def one(c):
            body = F.call_function("regexp_extract", c, pat, F.lit(1))
            tail = F.call_function("regexp_extract", c, pat, F.lit(2))
            return F.when(
                F.substring(c, 1, 1) == q,
                F.concat(F.replace(body, F.concat(q, q), q), tail),
            ).otherwise(c)

        return F.transform(raw, one)


def rlike(col: Column, pattern: Column) -> Column:
    """True when ``pattern`` (a per-row column) matches somewhere in ``col``.

    Counted with ``regexp_count``, which keeps the last compiled pattern; the
    patterns are constant per job, so each task compiles each one once.
    """
    return F.regexp_count(col, pattern) > 0
