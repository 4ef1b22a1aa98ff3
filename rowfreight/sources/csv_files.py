"""Reports over the landed CSV files: records, headers, skips, malformed rows,
lineage, cheap count estimates, landing backlog and declared encodings.

Each ``(spark, folder)`` function reads the service's tables from ``folder``
and returns a DataFrame; the parsing itself is :mod:`rowfreight.sources.csv_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowfreight import tables
from rowfreight.session import config_side, materialize, utc_day
from rowfreight.sources.charsets import UNKNOWN_CHARSET, decoded_lines
from rowfreight.sources.csv_lines import ParsedCsv, csv_settings, parse_csv_lines

MALFORMED = "Malformed row: expected "


def parsed(spark: SparkSession, folder: str) -> ParsedCsv:
    return parse_csv_lines(tables.read(spark, folder, "csv_lines"), tables.read(spark, folder, "jobs"))


def malformed_error(expected, found):
    return F.concat(
        F.lit(MALFORMED), expected.cast("string"), F.lit(" fields, found "), found.cast("string")
    )


def scan_records(p: ParsedCsv) -> DataFrame:
    """Kept records of every CSV job: fields by header name, or malformed."""
    return p.records.where("kept").select("job_id", "file_path", "record_no", "fields", "malformed")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV job's landed lines parsed into records, with its reader settings."""
    return scan_records(parsed(spark, folder))


def headerless_files(p: ParsedCsv) -> DataFrame:
    recs = p.records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("malformed")).alias("malformed")
    )
    return (
        p.files.where(~F.col("has_header") & (F.col("n_records") > 0))
        .join(recs, "file_path", "left")
        .select(
            "job_id",
            "file_path",
            F.col("names").alias("field_names"),
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
        )
    )


def csv_headerless(spark: SparkSession, folder: str) -> DataFrame:
    """Files of jobs without a header row: generated names col_0.. and record counts."""
    return headerless_files(parsed(spark, folder))


def skip_accounting(p: ParsedCsv) -> DataFrame:
    return p.files.select(
        "job_id",
        "file_path",
        F.col("n_data").cast("long").alias("records_read"),
        F.col("skipped").cast("long"),
        F.col("kept").cast("long"),
        F.when(F.col("kept") > 0, F.col("skipped") + 1).cast("long").alias("first_kept_record_no"),
    )


def csv_skip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: data records read, how many leading ones the job skips, and what is kept."""
    return skip_accounting(parsed(spark, folder))


def malformed_records(p: ParsedCsv) -> DataFrame:
    return p.records.where(F.col("kept") & F.col("malformed")).select(
        "job_id",
        "file_path",
        "source_line",
        "start_line_no",
        "expected",
        "found",
        malformed_error(F.col("expected"), F.col("found")).alias("error"),
    )


def csv_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose cell count differs from the file's width, with position and reason."""
    return malformed_records(parsed(spark, folder))


def lineage(p: ParsedCsv) -> DataFrame:
    return p.records.where("kept").select(
        "job_id",
        "record_index",
        F.col("file_path").alias("source_file"),
        "source_line",
    )


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept record's file, record position and job-wide index from 0."""
    return lineage(parsed(spark, folder))


def count_estimates(csv_lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Record count estimates from physical lines alone (no parsing).

    Lines of a file are numbered 1..n without gaps, so ``max(line_no)`` is the
    line count; it is a partial aggregate, cheap for any file size.
    """
    per_file = csv_lines.groupBy("job_id", "file_path").agg(
        F.max("line_no").cast("long").alias("physical_lines")
    )
    settings = config_side(csv_settings(jobs).select("job_id", "has_header"))
    df = per_file.join(settings, "job_id")
    df = df.withColumn(
        "estimate",
        F.when(F.col("has_header"), F.col("physical_lines") - 1).otherwise(F.col("physical_lines")),
    )
    return df.select(
        "job_id",
        "file_path",
        "physical_lines",
        "estimate",
        F.sum("estimate").over(Window.partitionBy("job_id")).alias("job_estimate"),
    )


def source_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and job: the expected record count, estimated from physical lines."""
    return count_estimates(tables.read(spark, folder, "csv_lines"), tables.read(spark, folder, "jobs"))


def backlog(csv_lines: DataFrame) -> DataFrame:
    """Files and lines landed per job and UTC day, and files landing late.

    A file is late when the first ``YYYY-MM-DD`` segment of its path names a
    date more than one day before the day it landed.
    """
    per_file = csv_lines.groupBy("job_id", "file_path", utc_day(F.col("landed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    folder_date = F.try_to_date(
        F.regexp_extract(F.col("file_path"), "(?:^|/)(\\d{4}-\\d{2}-\\d{2})(?:/|$)", 1), "yyyy-MM-dd"
    )
    per_file = per_file.withColumn(
        "late", F.coalesce(F.datediff(F.col("day"), folder_date) > 1, F.lit(False))
    )
    return per_file.groupBy("job_id", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("long").alias("lines"),
        F.count_if("late").alias("late_files"),
    )


def landing_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and landing day: files, lines and late files."""
    return backlog(tables.read(spark, folder, "csv_lines"))


# Character sets a declared encoding may name, as the JVM spells them.
SUPPORTED_ENCODINGS = ["US-ASCII", "ISO-8859-1", "UTF-8", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32"]


def encoding_report(csv_lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per file: the job's declared character set and whether its text fits it.

    Lines are stored already decoded. Lines holding characters the declared
    set cannot encode, and lines holding a U+FFFD replacement character left by
    an earlier bad decode, are counted; a byte-order mark on line 1 is noted.
    For sets outside ``SUPPORTED_ENCODINGS`` nothing is checked and the count of
    lines that do not fit is null.
    """
    enc = F.upper(F.regexp_replace(F.coalesce(F.col("encoding"), F.lit("utf-8")), "_", "-"))
    cfg = jobs.where(F.col("source_type") == "csv").select("job_id", enc.alias("charset"))
    df = csv_lines.select("job_id", "file_path", "line_no", "line").join(config_side(cfg), "job_id")
    supported = F.col("charset").isin(*SUPPORTED_ENCODINGS)
    fits = (
        F.when(F.col("charset") == "US-ASCII", F.col("line").rlike("^[\\x{0}-\\x{7F}]*$"))
        .when(F.col("charset") == "ISO-8859-1", F.col("line").rlike("^[\\x{0}-\\x{FF}]*$"))
        .when(supported, F.lit(True))
    )
    return df.groupBy("job_id", "file_path", "charset").agg(
        F.first(supported).alias("supported"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") == 1) & F.col("line").startswith("﻿")).alias("bom_lines"),
        F.count_if(F.col("line").contains("�")).alias("replacement_lines"),
        F.when(F.first(supported), F.count_if(~fits)).alias("unencodable_lines"),
    )


def charset_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Declared character set per CSV file, and how many decoded lines do not fit it."""
    return encoding_report(tables.read(spark, folder, "csv_lines"), tables.read(spark, folder, "jobs"))


def read_landed_files(spark: SparkSession, path: str, charset: str = "UTF-8", job_id: str | None = None) -> DataFrame:
    """Raw landed files decoded in ``charset`` into one row per physical line.

    The result has the shape the CSV scan reads (job_id, file_path,
    landed_at, line_no, line), so files in UTF-16 or a legacy set are decoded
    before parsing. Lines are split on line feeds (a trailing carriage return
    stays for the scan to drop), and blank lines are lines. Bytes that the set
    cannot decode become U+FFFD.
    """
    raw = spark.read.format("binaryFile").load(path).select(
        F.lit(job_id).cast("string").alias("job_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("landed_at"),
        F.lit(charset).alias("charset"),
        "content",
    )
    return decoded_lines(raw).where(F.col("line_no").isNotNull()).drop("error")


def declared_files(landed_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """Landed files with their ``charset``: their own, else their job's, else UTF-8."""
    of_jobs = jobs.select("job_id", F.col("encoding").alias("_of_job"))
    files = landed_files.join(config_side(of_jobs), "job_id", "left")
    return files.withColumn("charset", F.coalesce("encoding", "_of_job", F.lit("UTF-8"))).drop("_of_job")


def decoded_records(landed_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """Landed files (content binary) decoded in their declared character set, then parsed.

    A file's own ``encoding`` holds before its job's, and UTF-8 if both are null.
    One row per kept record; ``damaged`` marks records with U+FFFD, left by bytes
    that the set cannot decode. A file in an unknown set has one row without a
    record and an ``error``. Empty files have none.
    """
    files = declared_files(landed_files, jobs)
    lines = materialize(decoded_lines(files), "decoded-lines")
    records = scan_records(parse_csv_lines(lines.where(F.col("line_no").isNotNull()).drop("error"), jobs))
    cells = F.map_values("fields")
    records = records.join(files.select("file_path", "charset"), "file_path").select(
        "job_id",
        "file_path",
        "charset",
        "record_no",
        "fields",
        "malformed",
        F.coalesce(F.exists(cells, lambda v: v.contains("\ufffd")), F.lit(False)).alias("damaged"),
        F.lit(None).cast("string").alias("error"),
    )
    unknown = lines.where(F.col("error") == UNKNOWN_CHARSET).join(files.select("file_path", "charset"), "file_path").select(
        "job_id", "file_path", "charset", F.concat(F.lit("Unknown character set: "), F.col("charset")).alias("error")
    )
    return records.unionByName(unknown, allowMissingColumns=True)


def csv_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the landed raw files in each file's declared character set, ready for the CSV scan."""
    return decoded_lines(declared_files(tables.read(spark, folder, "landed_files"), tables.read(spark, folder, "jobs")))
