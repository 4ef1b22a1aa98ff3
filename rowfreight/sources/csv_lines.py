"""Landed CSV files, stored one physical line per row, read back into records.

A record can span lines (a quoted field may hold line feeds), so where a
record starts depends on every earlier line of its file. Each line is a
function from "state at line start" (at a record start, or inside an open
quoted field) to the state at its end; there are only four such functions
(keep, flip, always-closed, always-open), and composing them is associative.
The scan therefore runs in two levels, so that no file, however large, is
handled by one task:

1. lines are cut into fixed-size chunks of a file and, inside each chunk,
   window functions compose the line functions for both possible chunk start
   states (one shuffle of the lines, partitioned by ``(file_path, chunk)``);
2. the per-chunk summaries (one row per chunk) are composed per file, which
   gives every chunk its real start state, record count and last record start.

Joining the chunk table back keeps the lines' partitioning, so only the small
side moves. Single-line records (the common case) are then complete where they
are; only lines of multi-line records are grouped by record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.functions.csvtext import PATTERN_COLUMNS, Dialect, dialect_patterns, first_char
from rowfreight.session import config_side, materialize

# Lines per chunk of a file in the first scan level.
LINE_CHUNK = 1 << 20


@dataclass
class ParsedCsv:
    """Everything the CSV jobs need from one scan of the landed lines.

    ``records``: one row per data record (header excluded, skipped records
    included, ``kept`` false for those), with lineage and parsed cells.
    ``files``: one row per file with its header, width and record counts.
    """

    settings: DataFrame
    records: DataFrame
    files: DataFrame


def csv_settings(jobs: DataFrame) -> DataFrame:
    """Reader settings of the CSV jobs, with the documented defaults applied,
    and the job's field patterns (see :func:`dialect_patterns`)."""
    base = jobs.where(F.col("source_type") == "csv").select(
        "job_id",
        first_char(F.col("delimiter"), ",").alias("delim"),
        first_char(F.col("quote_char"), '"').alias("quote"),
        F.coalesce(F.col("has_header"), F.lit(True)).alias("has_header"),
        F.coalesce(F.col("skip_rows"), F.lit(0)).cast("long").alias("skip_rows"),
    )
    return base.select("*", *dialect_patterns(F.col("delim"), F.col("quote")))


def line_text(line: Column, line_no: Column) -> Column:
    """A stored line as file text: one trailing CR dropped, a leading BOM dropped on line 1."""
    no_cr = F.regexp_replace(line, "\\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def _states_before(df: DataFrame, frame, f0: str, f1: str, out0: str, out1: str) -> DataFrame:
    """Compose per-row state functions over ``frame`` (which ends before the row).

    ``f0``/``f1`` are the row's end state for start state 0/1. Writes the state
    before the row for a partition start state of 0 (``out0``) and 1 (``out1``):
    the last constant function fixes the state, later flips toggle it.
    """
    flip = ((F.col(f0) == 1) & (F.col(f1) == 0)).cast("long")
    const = F.col(f0) == F.col(f1)
    df = df.withColumn("_flips", F.coalesce(F.sum(flip).over(frame), F.lit(0)))
    df = df.withColumn(
        "_fixed",
        F.last(
            F.when(const, F.struct(F.col("_flips").alias("n"), F.col(f0).alias("v"))),
            ignorenulls=True,
        ).over(frame),
    )
    for start, out in ((0, out0), (1, out1)):
        df = df.withColumn(
            out,
            F.when(F.col("_fixed").isNull(), (F.lit(start) + F.col("_flips")) % 2)
            .otherwise((F.col("_fixed.v") + F.col("_flips") - F.col("_fixed.n")) % 2)
            .cast("int"),
        )
    return df.drop("_flips", "_fixed")


def _pick(state: Column, when0: Column, when1: Column) -> Column:
    return F.when(state == 0, when0).otherwise(when1)


def parse_csv_lines(
    csv_lines: DataFrame, jobs: DataFrame, chunk_lines: int = LINE_CHUNK, keep_lineage: bool = False
) -> ParsedCsv:
    """Parse the landed lines of every CSV job into records (see module doc).

    The line states and the records are each written once below the
    checkpoint folder (unless ``keep_lineage``), since every CSV report and
    job reads them; the per-file table is small and derived from the stored
    line states when needed.
    """
    settings = csv_settings(jobs)
    dialect = Dialect()
    patterns = ["delim", "quote", *PATTERN_COLUMNS]
    lines = csv_lines.select("job_id", "file_path", "line_no", "line").join(
        config_side(settings.select("job_id", *patterns)), "job_id"
    )
    lines = lines.select(
        "job_id",
        "file_path",
        "line_no",
        *patterns,
        line_text(F.col("line"), F.col("line_no")).alias("text"),
        F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("long").alias("chunk"),
    )

    w = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Stored copies of a line (same file and line number) are read once.
    lines = lines.withColumn("_prev_no", F.lag("line_no").over(w)).where(
        F.col("_prev_no").isNull() | (F.col("_prev_no") != F.col("line_no"))
    )
    lines = lines.select(
        "job_id",
        "file_path",
        "chunk",
        "line_no",
        "text",
        dialect.ends_open_from_start(F.col("text")).cast("int").alias("f0"),
        dialect.ends_open_from_inside(F.col("text")).cast("int").alias("f1"),
        (F.length("text") == 0).alias("blank"),
    )
    lines = _states_before(lines, before, "f0", "f1", "b0", "b1")
    starts = {s: (F.col("b" + s) == 0) & ~F.col("blank") for s in ("0", "1")}
    lines = lines.select(
        "*",
        *[_pick(F.col("b" + s), F.col("f0"), F.col("f1")).alias("a" + s) for s in ("0", "1")],
        *[starts[s].alias("st" + s) for s in ("0", "1")],
        *[F.sum(starts[s].cast("long")).over(upto).alias("cnt" + s) for s in ("0", "1")],
        *[F.max(F.when(starts[s], F.col("line_no"))).over(upto).alias("rs" + s) for s in ("0", "1")],
    )

    # Second level: one row per chunk, composed per file.
    chunks = lines.groupBy("job_id", "file_path", "chunk").agg(
        F.max_by(F.struct("a0", "a1", "cnt0", "cnt1"), "line_no").alias("last"),
        F.max("rs0").alias("r0"),
        F.max("rs1").alias("r1"),
    )
    chunks = chunks.select(
        "job_id",
        "file_path",
        "chunk",
        F.col("last.a0").alias("g0"),
        F.col("last.a1").alias("g1"),
        F.coalesce(F.col("last.cnt0"), F.lit(0)).alias("c0"),
        F.coalesce(F.col("last.cnt1"), F.lit(0)).alias("c1"),
        "r0",
        "r1",
    )
    wc = Window.partitionBy("file_path").orderBy("chunk")
    before_c = wc.rowsBetween(Window.unboundedPreceding, -1)
    chunks = _states_before(chunks, before_c, "g0", "g1", "start_state", "_unused")
    chunks = chunks.select(
        "job_id",
        "file_path",
        "chunk",
        "start_state",
        _pick(F.col("start_state"), F.col("c0"), F.col("c1")).alias("act_cnt"),
    ).withColumn("carried_cnt", F.coalesce(F.sum("act_cnt").over(before_c), F.lit(0)))

    states = lines.join(
        chunks.select("file_path", "chunk", "start_state", "carried_cnt"),
        ["file_path", "chunk"],
    )
    sc = F.col("start_state")
    sb = _pick(sc, F.col("b0"), F.col("b1"))
    states = states.select(
        "job_id",
        "file_path",
        "chunk",
        "line_no",
        "text",
        sb.alias("state_before"),
        _pick(sb, F.col("f0"), F.col("f1")).alias("state_after"),
        _pick(sc, F.col("st0"), F.col("st1")).alias("is_start"),
        (F.col("carried_cnt") + _pick(sc, F.col("cnt0"), F.col("cnt1"))).alias("ord"),
    ).where(F.col("is_start") | (F.col("state_before") == 1))
    if not keep_lineage:
        states = materialize(states, "csv-line-states")

    one_line = F.col("is_start") & (F.col("state_after") == 0)
    single = states.where(one_line).select(
        "job_id", "file_path", "chunk", "ord", F.col("line_no").alias("start_line_no"), "text"
    )
    multi = (
        states.where(~one_line)
        .groupBy("job_id", "file_path", "ord")
        .agg(
            F.min("chunk").alias("chunk"),
            F.min("line_no").alias("start_line_no"),
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]
                ),
                "\n",
            ).alias("text"),
        )
    )

    # File table: record counts (the last ordinal), header from record 1.
    # Files with only blank lines have no state rows, so files are listed from the input.
    listed = csv_lines.select("job_id", "file_path").distinct()
    counts = listed.join(
        states.groupBy("file_path").agg(F.max("ord").alias("n_records")), "file_path", "left"
    ).select("job_id", "file_path", F.coalesce("n_records", F.lit(0)).alias("n_records"))
    first = (
        single.where(F.col("ord") == 1)
        .select("file_path", "text")
        .unionByName(multi.where(F.col("ord") == 1).select("file_path", "text"))
    )
    files = counts.join(first, "file_path", "left").join(config_side(settings), "job_id")
    first_cells = dialect.cells(F.col("text"))
    hh = F.col("has_header")
    files = files.select(
        "*", F.when(F.col("text").isNotNull(), F.size(first_cells)).alias("width"), first_cells.alias("_cells")
    )
    names = (
        F.when(F.col("text").isNull(), F.lit(None))
        .when(hh, F.col("_cells"))
        .otherwise(
            F.transform(
                F.sequence(F.lit(0), F.col("width") - 1),
                lambda i: F.concat(F.lit("col_"), i.cast("string")),
            )
        )
    )
    files = files.select("*", names.alias("names"))
    n_data = F.when(hh, F.greatest(F.col("n_records") - 1, F.lit(0))).otherwise(F.col("n_records"))
    files = files.select(
        "job_id",
        "file_path",
        "has_header",
        "skip_rows",
        "width",
        "names",
        F.array_distinct("names").alias("key_names"),
        F.transform(
            F.array_distinct("names"),
            lambda n: (F.size("names") - F.array_position(F.reverse("names"), n) + 1).cast("int"),
        ).alias("key_pos"),
        "n_records",
        n_data.alias("n_data"),
        F.least(F.col("skip_rows"), n_data).alias("skipped"),
    )
    files = files.withColumn("kept", F.col("n_data") - F.col("skipped"))
    wf = Window.partitionBy("job_id").orderBy("file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = files.withColumn("index_base", F.coalesce(F.sum("kept").over(wf), F.lit(0)))

    ctx = states.select("file_path", "chunk").distinct().join(files.drop("job_id"), "file_path")
    recs = single.join(ctx, ["file_path", "chunk"]).unionByName(
        multi.join(ctx, ["file_path", "chunk"])
    )
    recs = recs.join(config_side(settings.select("job_id", *patterns)), "job_id")
    hh_int = F.col("has_header").cast("long")
    recs = recs.select(
        "*",
        dialect.cells(F.col("text")).alias("cells"),
        (F.col("ord") - hh_int).alias("record_no"),
    ).where(F.col("record_no") >= 1)
    found = F.size("cells")
    malformed = found != F.col("width")
    fields = F.map_from_arrays(
        F.col("key_names"),
        F.transform("key_pos", lambda i: F.nullif(F.element_at("cells", i), F.lit(""))),
    )
    kept = F.col("record_no") > F.col("skip_rows")
    records = recs.select(
        "job_id",
        "file_path",
        "record_no",
        "start_line_no",
        (F.col("record_no") + hh_int).alias("source_line"),
        kept.alias("kept"),
        F.when(kept, F.col("index_base") + F.col("record_no") - F.col("skip_rows") - 1).alias(
            "record_index"
        ),
        "cells",
        found.cast("int").alias("found"),
        F.col("width").cast("int").alias("expected"),
        malformed.alias("malformed"),
        F.when(~malformed, fields).alias("fields"),
    )
    if not keep_lineage:
        records = materialize(records, "csv-records")
    return ParsedCsv(settings=settings, records=records, files=files)
