"""Delivery receipts read as acknowledgements.

A receipt is one HTTP attempt to send a batch. Its reply says how the
records fared in one of three shapes: a ``results`` array (array position is
the record's position in the batch), an ``errors`` array with a ``created``
count, or anything else, which counts the whole batch as delivered. These
are column expressions over the receipts table; reply bodies are parsed once
into ``variant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowfreight.functions.values import is_integer_variant, with_json_parsed
from rowfreight.session import is_2xx

UNKNOWN_ERROR = "Unknown error"


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Stored copies of a receipt (same receipt_id) counted once."""
    return receipts.dropDuplicates(["receipt_id"])


def response_class(status: Column) -> Column:
    """ok (2xx), rate_limited (429), fatal (401, 403) or retryable (anything else, no reply)."""
    return (
        F.when(is_2xx(status), F.lit("ok"))
        .when(status == 429, F.lit("rate_limited"))
        .when(status.isin(401, 403), F.lit("fatal"))
        .otherwise(F.lit("retryable"))
    )


def retry_after_secs(header: Column) -> Column:
    """Whole seconds of a Retry-After header; dates, words and empty values give null."""
    t = F.regexp_replace(header, "^\\s+|\\s+$", "")
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))


def _entries(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def with_reply(receipts: DataFrame) -> DataFrame:
    """Adds ``results`` and ``errors`` arrays, ``created`` and ``ack_format``.

    Of a key that an object of the reply repeats, the last value counts.
    """
    df = with_json_parsed(receipts, F.col("reply_body"), "_doc", allow_duplicate_keys=True)
    df = df.withColumn("_root", _entries(F.col("_doc")))
    df = df.select(
        "*",
        _array(F.try_element_at(F.col("_root"), F.lit("results"))).alias("results"),
        _array(F.try_element_at(F.col("_root"), F.lit("errors"))).alias("errors"),
        F.try_element_at(F.col("_root"), F.lit("created")).alias("_created"),
    )
    created = F.when(
        is_integer_variant(F.col("_created"))
        & (F.try_variant_get(F.col("_created"), "$", "decimal(38,0)") >= 0),
        F.try_variant_get(F.col("_created"), "$", "long"),
    )
    fmt = (
        F.when(F.col("results").isNotNull(), F.lit("results"))
        .when(F.col("errors").isNotNull(), F.lit("errors"))
        .when(F.col("_doc").isNotNull(), F.lit("json"))
        .otherwise(F.lit("text"))
    )
    return df.select(
        *[c for c in df.columns if not c.startswith("_")],
        F.coalesce(created, F.lit(0)).cast("long").alias("created"),
        fmt.alias("ack_format"),
    )


def _at(e: Column, key: str) -> Column:
    """The value under ``key`` of a variant object (null for non-objects)."""
    return F.try_variant_get(e, f"$.{key}", "variant")


def _string_at(e: Column, key: str) -> Column:
    """The string under ``key``, or null when it is absent or not a string.

    Element expressions run inside array lambdas, which are evaluated row by
    row; they use direct path lookups on the small value, not conversions of
    the whole element.
    """
    v = _at(e, key)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def result_ok(e: Column) -> Column:
    """A results element counts as success when its status is missing, not a string, or 'success'."""
    status = _string_at(e, "status")
    return status.isNull() | (status == "success")


def result_items(results: Column) -> Column:
    """Per element of a results array: ``ok``, ``error`` and ``returned_id``."""

    def one(e, i):
        ok = result_ok(e)
        return F.struct(
            i.alias("position"),
            ok.alias("ok"),
            F.when(~ok, F.coalesce(_string_at(e, "error"), F.lit(UNKNOWN_ERROR))).alias("error"),
            _string_at(e, "id").alias("returned_id"),
        )

    return F.transform(results, one)


def error_index(e: Column) -> Column:
    """An errors element's ``index`` when a non-negative integer, else 0."""
    v = _at(e, "index")
    t = F.schema_of_variant(v)
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike("^DECIMAL\\(\\d+,0\\)$")
    n = F.try_variant_get(v, "$", "decimal(38,0)")
    return F.when(integral & (n >= 0), n).otherwise(F.lit(0)).try_cast("long")


def error_items(errors: Column) -> Column:
    """Per element of an errors array: ``index`` (non-negative integer, else 0),
    ``error`` (a string, else 'Unknown error') and ``id`` (only when a string)."""

    def one(e):
        return F.struct(
            error_index(e).alias("index"),
            F.coalesce(_string_at(e, "error"), F.lit(UNKNOWN_ERROR)).alias("error"),
            _string_at(e, "id").alias("id"),
        )

    return F.transform(errors, one)


def record_at(record_indexes: Column, position: Column) -> Column:
    """The record index at a 0-based position of the batch, null when out of range."""
    return F.when((position >= 0) & (position < F.size(record_indexes)), F.get(record_indexes, position.try_cast("int")))


def with_counts(df: DataFrame) -> DataFrame:
    """Per receipt (after :func:`with_reply`): ``total``, ``success``, ``failed`` as the
    batch outcome of that attempt."""
    total = F.size("record_indexes")
    res_ok = F.size(F.filter(F.col("results"), result_ok))
    res_bad = F.size(F.col("results")) - res_ok
    ok = is_2xx(F.col("http_status"))
    fmt = F.col("ack_format")
    success = (
        F.when(~ok | F.col("http_status").isNull(), F.lit(0))
        .when(fmt == "results", res_ok)
        .when(fmt == "errors", F.col("created"))
        .otherwise(total)
    )
    failed = (
        F.when(~ok | F.col("http_status").isNull(), total)
        .when(fmt == "results", res_bad)
        .when(fmt == "errors", F.size("errors"))
        .otherwise(F.lit(0))
    )
    return df.select(
        "*",
        total.cast("int").alias("total"),
        F.coalesce(success, F.lit(0)).cast("long").alias("success"),
        F.coalesce(failed, total).cast("long").alias("failed"),
    )


def deciding_attempts(receipts: DataFrame) -> DataFrame:
    """Per (run_id, batch_number): the attempt that decides the batch (highest
    attempt, ties by lowest receipt_id), with ``first_sent_at`` of the batch."""
    w = Window.partitionBy("run_id", "batch_number").orderBy(F.desc("attempt"), "receipt_id")
    df = receipts.withColumn("_rank", F.row_number().over(w)).withColumn(
        "first_sent_at", F.min("sent_at").over(Window.partitionBy("run_id", "batch_number"))
    )
    return df.where(F.col("_rank") == 1).drop("_rank")


def failures(decided: DataFrame) -> DataFrame:
    """Record failures of deciding attempts (after :func:`with_reply`).

    A non-2xx batch fails every record with 'Batch failed: <status>' (or 'no
    reply'); a 2xx batch fails the records its reply marks as failed.
    """
    ok = F.coalesce(is_2xx(F.col("http_status")), F.lit(False))
    indexes, status = F.col("record_indexes"), F.coalesce(F.col("http_status").cast("string"), F.lit("no reply"))

    def failure(position: Column, record: Column, error: Column, returned_id: Column) -> Column:
        return F.struct(
            position.try_cast("int").alias("position"),
            record.alias("record_index"),
            error.alias("error"),
            returned_id.alias("returned_id"),
        )

    whole = F.transform(
        indexes, lambda r, i: failure(i, r, F.concat(F.lit("Batch failed: "), status), F.lit(None).cast("string"))
    )
    marked = F.transform(
        F.filter(result_items(F.col("results")), lambda r: ~r["ok"]),
        lambda r: failure(r["position"], record_at(indexes, r["position"]), r["error"], r["returned_id"]),
    )
    listed = F.transform(
        error_items(F.col("errors")),
        lambda e: failure(e["index"], record_at(indexes, e["index"]), e["error"], e["id"]),
    )
    found = F.when(~ok, whole).when(F.col("ack_format") == "results", marked)
    found = found.when(F.col("ack_format") == "errors", listed)
    return decided.select("run_id", "job_id", "batch_number", F.inline(found))
