"""Stored REST replies read as paging chains and unwrapped into records.

Each row of ``api_pages`` is one request and its reply. Replies are parsed
once into ``variant`` (exact numbers, nesting, nulls), the record array is
found by the job's dotted response path or automatically, and each paging
chain is cut at its end rule (first short page for offset and page numbers;
first empty page or missing cursor for cursors). Everything is column
expressions and aggregates over the pages table: a chain is summarised by a
``groupBy(chain_id)``, never walked by one task, and records of long chains
are numbered with two-level prefix sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowfreight import tables
from rowfreight.functions.values import (
    is_big_int,
    with_json_parsed,
    variant_is_empty,
    variant_kind,
    variant_text,
)
from rowfreight.operators.ordinals import exclusive_prefix_sum
from rowfreight.operators.skew import salted_join
from rowfreight.session import config_side, is_2xx, materialize

DEFAULT_PAGE_LIMIT = 100
AUTO_KEYS = ["data", "results", "items"]


def _no_variant() -> Column:
    return F.lit(None).cast("variant")


def reply_outcome(status: Column, parsed: Column) -> Column:
    """ok, http_error (no status or not 2xx) or bad_json (not one JSON value)."""
    return (
        F.when(status.isNull() | ~is_2xx(status), F.lit("http_error"))
        .when(parsed.isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )


def parse_pages(api_pages: DataFrame) -> DataFrame:
    """Pages with their parsed body (``doc``), ``outcome`` and ``repeats_keys``.

    A reply is valid JSON even when an object in it repeats a key; such a
    reply is parsed with the last value of each repeated key winning, and
    ``repeats_keys`` marks it so its objects can be checked one by one.
    """
    df = with_json_parsed(api_pages, F.col("body"), "doc", allow_duplicate_keys=True)
    # Built outside the lenient scope, this parse refuses repeated keys.
    df = df.withColumn("repeats_keys", F.col("doc").isNotNull() & F.try_parse_json(F.col("body")).isNull())
    return df.withColumn("outcome", reply_outcome(F.col("http_status"), F.col("doc")))


def rest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reply classified as ok, http_error or bad_json."""
    pages = parse_pages(tables.read(spark, folder, "api_pages"))
    return pages.select("page_id", "job_id", "chain_id", "outcome")


def path_steps(path: Column) -> Column:
    return F.when(path == "", F.array().cast("array<string>")).otherwise(F.split(path, "\\."))


def as_object(v: Column) -> Column:
    """A variant object as ``map<string,variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A variant array as ``array<variant>``; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def follow_path(doc: Column, path: Column) -> Column:
    """Walk a dotted path of object keys: ``struct(v variant, err string)``.

    ``err`` is 'not_object' when a step meets a non-object and 'missing_key'
    when the object lacks the key. Each step converts only the value it
    enters, so the whole reply is converted once.
    """
    init = F.struct(doc.alias("v"), F.lit(None).cast("string").alias("err"))

    def step(acc, key):
        entries = as_object(acc["v"])
        return (
            F.when(acc["err"].isNotNull(), acc)
            .when(entries.isNull(), F.struct(_no_variant().alias("v"), F.lit("not_object").alias("err")))
            .when(
                ~F.map_contains_key(entries, key),
                F.struct(_no_variant().alias("v"), F.lit("missing_key").alias("err")),
            )
            .otherwise(
                F.struct(
                    F.try_element_at(entries, key).alias("v"), F.lit(None).cast("string").alias("err")
                )
            )
        )

    return F.aggregate(path_steps(path), init, step)


def rest_job_settings(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("source_type") == "restapi").select(
        "job_id",
        F.coalesce(F.col("paging"), F.lit("none")).alias("paging"),
        "response_path",
        "next_cursor_path",
    )


def json_text_at(text: Column, path: Column) -> Column:
    """The compact JSON text found at ``path``, with keys in the order of ``text``."""
    return F.call_function("get_json_object", text, path)


def written_value(text: Column, key: Column) -> Column:
    """The text under ``key`` of a JSON object's own ``text``; of a repeated key, the last."""
    entries = F.map_entries(F.from_json(text, "map<string,string>"))
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]


def text_in_source_order(value: Column, written: Column) -> Column:
    """Text form of a parsed value; arrays and objects keep the key order of ``written``, their source text.

    Parsed objects hold their keys sorted, so only the source text has their order.
    """
    nested = variant_kind(value).isin("array", "object")
    return F.when(nested, F.coalesce(json_text_at(written, F.lit("$")), variant_text(value))).otherwise(variant_text(value))


def unwrapped_pages(api_pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pages of REST jobs with ``arr`` (the record array), ``unwrap_err``,
    ``source_key`` and ``objects`` (object elements with their position).

    The steps are separate projections so that each expensive value (the
    parsed reply, its root object, the walked path) is computed once.
    """
    pages = parse_pages(api_pages).join(config_side(rest_job_settings(jobs)), "job_id")
    ok = F.col("outcome") == "ok"
    pages = pages.withColumn(
        "_walk",
        F.when(ok & F.col("response_path").isNotNull(), follow_path(F.col("doc"), F.col("response_path"))),
    ).withColumn("_root", F.when(ok & F.col("response_path").isNull(), as_object(F.col("doc"))))
    auto = [(F.when(ok & F.col("response_path").isNull(), as_array(F.col("doc"))), None)] + [
        (as_array(F.try_element_at(F.col("_root"), F.lit(k))), k) for k in AUTO_KEYS
    ]
    pages = pages.select(
        "*",
        as_array(F.col("_walk.v")).alias("_path_arr"),
        *[c.alias(f"_auto{i}") for i, (c, _) in enumerate(auto)],
    )
    auto_arr = F.coalesce(*[F.col(f"_auto{i}") for i in range(len(auto))])
    auto_key = F.lit(None).cast("string")
    for i, (_, k) in reversed(list(enumerate(auto))):
        auto_key = F.when(F.col(f"_auto{i}").isNotNull(), F.lit(k).cast("string")).otherwise(auto_key)
    configured = F.col("response_path").isNotNull()
    path_err = F.coalesce(F.col("_walk.err"), F.when(F.col("_path_arr").isNull(), F.lit("not_array")))
    pages = pages.select(
        *[c for c in pages.columns if not c.startswith("_")],
        F.when(ok, F.when(configured, F.col("_path_arr")).otherwise(auto_arr)).alias("_arr"),
        F.when(ok, F.when(configured, path_err).otherwise(F.when(auto_arr.isNull(), F.lit("no_array")))).alias(
            "unwrap_err"
        ),
        F.when(ok, F.when(configured, F.col("response_path")).otherwise(auto_key)).alias("source_key"),
    )
    # JSON path of the record array, for reading an element's own text.
    steps = F.when(F.col("response_path").isNotNull(), path_steps(F.col("response_path"))).otherwise(
        F.when(F.col("source_key").isNotNull(), F.array(F.col("source_key"))).otherwise(
            F.array().cast("array<string>")
        )
    )
    array_path = F.concat(
        F.lit("$"),
        F.array_join(F.transform(steps, lambda k: F.concat(F.lit("['"), k, F.lit("']"))), ""),
    )

    pages = pages.withColumn("array_path", array_path)

    def element(e, i):
        entries = as_object(e)
        raw = json_text_at(F.col("body"), F.concat("array_path", F.lit("["), i.cast("string"), F.lit("]")))
        written = F.size(F.from_json(raw, "map<string,string>"))
        # Only replies that repeat a key somewhere pay for reading element text.
        repeated = F.when(F.col("repeats_keys"), written > F.size(entries)).otherwise(F.lit(False))
        return F.struct(
            i.alias("element_no"), e.alias("obj"), entries.alias("entries"), repeated.alias("duplicate_keys")
        )

    elements = F.transform(F.col("arr"), element)
    pages = pages.withColumn("arr", F.when(F.col("unwrap_err").isNull(), F.col("_arr"))).drop("_arr")
    return pages.withColumn("objects", F.filter(elements, lambda x: x["entries"].isNotNull()))


def object_id(entries: Column) -> Column:
    return variant_text(F.try_element_at(entries, F.lit("id")))


def explode_objects(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per object element: ``element_no`` (array position), ``ordinal``
    (position among objects) and ``obj``."""
    return pages.select(*keep, F.posexplode("objects").alias("ordinal", "o")).select(
        *keep,
        F.col("o.element_no").alias("element_no"),
        "ordinal",
        F.col("o.obj").alias("obj"),
        F.col("o.entries").alias("entries"),
        F.coalesce(F.col("o.duplicate_keys"), F.lit(False)).alias("duplicate_keys"),
    )


def unwrap_path_rows(pages: DataFrame) -> DataFrame:
    p = pages.where(F.col("response_path").isNotNull())
    fails = p.where(F.col("unwrap_err").isNotNull()).select(
        "page_id",
        F.lit(None).cast("int").alias("element_no"),
        F.lit(None).cast("string").alias("id"),
        F.col("unwrap_err").alias("error"),
    )
    objs = explode_objects(p.where(F.col("unwrap_err").isNull()), "page_id").select(
        "page_id", "element_no", object_id(F.col("entries")).alias("id"), F.lit(None).cast("string").alias("error")
    )
    return objs.unionByName(fails)


def unwrap_path(spark: SparkSession, folder: str) -> DataFrame:
    """Records at each REST job's configured response path, one per object element."""
    pages = unwrapped_pages(tables.read(spark, folder, "api_pages"), tables.read(spark, folder, "jobs"))
    return unwrap_path_rows(pages.where(F.col("outcome") == "ok"))


def unwrap_auto_rows(pages: DataFrame) -> DataFrame:
    p = pages.where(F.col("response_path").isNull())
    fails = p.where(F.col("unwrap_err").isNotNull()).select(
        "page_id",
        F.lit(None).cast("string").alias("source_key"),
        F.lit(None).cast("int").alias("element_no"),
        F.lit(None).cast("string").alias("id"),
        F.col("unwrap_err").alias("error"),
    )
    objs = explode_objects(p.where(F.col("unwrap_err").isNull()), "page_id", "source_key").select(
        "page_id",
        "source_key",
        "element_no",
        object_id(F.col("entries")).alias("id"),
        F.lit(None).cast("string").alias("error"),
    )
    return objs.unionByName(fails)


def unwrap_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Records of replies without a configured path: root array or data/results/items."""
    pages = unwrapped_pages(tables.read(spark, folder, "api_pages"), tables.read(spark, folder, "jobs"))
    return unwrap_auto_rows(pages.where(F.col("outcome") == "ok"))


def cursor_value(doc: Column, path: Column) -> Column:
    """Next-page cursor: a string as is, a number as its text, else null."""
    walked = follow_path(doc, path)
    v = F.when(walked["err"].isNull(), walked["v"])
    return F.when(variant_kind(v).isin("string", "number"), variant_text(v))


def next_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The next cursor of every ok reply of cursor-paged jobs."""
    pages = parse_pages(tables.read(spark, folder, "api_pages")).join(
        config_side(rest_job_settings(tables.read(spark, folder, "jobs"))), "job_id"
    )
    pages = pages.where((F.col("paging") == "cursor") & (F.col("outcome") == "ok"))
    return pages.select(
        "page_id",
        "chain_id",
        "request_seq",
        cursor_value(F.col("doc"), F.coalesce(F.col("next_cursor_path"), F.lit(""))).alias("next_cursor"),
    )


def chain_pages(api_pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pages of every chain with the facts its end rule needs.

    ``used_copy`` is false for the second copy of a request; ``stop`` marks a
    page that ends the chain and ``fail_reason`` a page that fails it. ``texts``
    holds the elements' own texts where an object has nested values.
    """
    pages = unwrapped_pages(api_pages, jobs)
    first_copy = Window.partitionBy("chain_id", "request_seq").orderBy("page_id")
    pages = pages.withColumn("used_copy", F.row_number().over(first_copy) == 1)
    limit = F.coalesce(F.col("limit_param"), F.lit(DEFAULT_PAGE_LIMIT))
    n_obj = F.size("objects")
    pages = pages.withColumn("n_obj", F.when(F.col("arr").isNotNull(), n_obj))
    pages = pages.withColumn(
        "next_cursor",
        F.when(
            (F.col("paging") == "cursor") & (F.col("outcome") == "ok"),
            cursor_value(F.col("doc"), F.coalesce(F.col("next_cursor_path"), F.lit(""))),
        ),
    )
    # Pages without a cursor repeat nothing; each is a group of its own, so that long chains stay spread.
    alone = F.when(F.col("next_cursor").isNull(), F.col("page_id"))
    repeat_w = Window.partitionBy("chain_id", "next_cursor", alone).orderBy("request_seq", "page_id")
    pages = pages.withColumn(
        "repeated",
        F.col("next_cursor").isNotNull()
        & F.col("used_copy")
        & (F.sum(F.col("used_copy").cast("int")).over(repeat_w.rowsBetween(Window.unboundedPreceding, 0)) > 1),
    )
    base_fail = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(F.col("arr").isNull(), F.lit("no_array"))
    )
    fail = (
        F.when(base_fail.isNotNull(), base_fail)
        .when(F.col("paging").isin("offset", "page") & (F.col("n_obj") > limit), F.lit("page_too_long"))
        .when((F.col("paging") == "cursor") & F.col("repeated"), F.lit("repeated_cursor"))
    )
    stop = (
        F.when(F.col("paging").isin("offset", "page"), F.col("n_obj") < limit)
        .when(F.col("paging") == "cursor", (F.col("n_obj") == 0) | F.col("next_cursor").isNull())
        .otherwise(F.lit(True))
    )
    has_nested = F.exists(
        "objects",
        lambda o: F.exists(F.map_values(o["entries"]), lambda v: variant_kind(v).isin("array", "object")),
    )
    texts = F.from_json(json_text_at(F.col("body"), F.col("array_path")), "array<string>")
    pages = pages.withColumn("texts", F.when(has_nested, texts))
    return pages.withColumn("fail_reason", F.when(F.col("used_copy"), fail)).withColumn(
        "stop", F.col("used_copy") & (F.coalesce(stop, F.lit(False)) | F.col("fail_reason").isNotNull())
    )


def stored_chain_pages(api_pages: DataFrame, jobs: DataFrame, element_texts: bool = False) -> DataFrame:
    """:func:`chain_pages` written once below the checkpoint folder, without
    the raw bodies, since every chain report reads it several times.

    Only reports that print nested values need ``element_texts``.
    """
    pages = chain_pages(api_pages, jobs).drop("body", "doc", "arr")
    if not element_texts:
        pages = pages.withColumn("texts", F.lit(None).cast("array<string>"))
    return materialize(pages, "chain-pages")


def chain_status(pages: DataFrame) -> DataFrame:
    """One row per chain: where it ends, whether it failed and why."""
    first_stop = pages.groupBy("job_id", "chain_id").agg(
        F.min(F.when(F.col("stop"), F.struct("request_seq", "fail_reason"))).alias("s"),
        F.count(F.lit(1)).alias("stored"),
    )
    return first_stop.select(
        "job_id",
        "chain_id",
        F.col("s.request_seq").alias("end_seq"),
        F.col("s.fail_reason").alias("reason"),
        "stored",
    )


def chain_pages_used(pages: DataFrame, status: DataFrame) -> DataFrame:
    """Pages each chain uses: first copies up to and including its end page."""
    # One chain can hold a large share of all pages: its rows are split.
    ends = status.select("chain_id", "end_seq", "reason")
    used = salted_join(pages, ends, ["chain_id"], F.col("page_id"), "inner").where(
        F.col("used_copy") & (F.col("end_seq").isNull() | (F.col("request_seq") <= F.col("end_seq")))
    )
    return used


def rest_chain_summary(pages: DataFrame) -> DataFrame:
    status = chain_status(pages)
    used = chain_pages_used(pages, status)
    counts = used.groupBy("chain_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages_used"),
        F.sum(F.coalesce("n_obj", F.lit(0))).alias("objects"),
    )
    df = status.join(counts, "chain_id", "left")
    failed = F.col("reason").isNotNull()
    return df.select(
        "job_id",
        "chain_id",
        F.when(failed, F.lit("failed")).otherwise(F.lit("complete")).alias("status"),
        "reason",
        F.coalesce("pages_used", F.lit(0)).cast("int").alias("pages_used"),
        F.when(failed, F.lit(0)).otherwise(F.coalesce("objects", F.lit(0))).cast("long").alias("records"),
        (F.col("stored") - F.coalesce("pages_used", F.lit(0))).cast("int").alias("ignored_pages"),
    )


def all_chain_pages(spark: SparkSession, folder: str) -> DataFrame:
    return stored_chain_pages(tables.read(spark, folder, "api_pages"), tables.read(spark, folder, "jobs"))


def rest_chain_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every REST chain: pages used, records taken, complete or failed and why."""
    return rest_chain_summary(all_chain_pages(spark, folder))


def chain_records(pages: DataFrame) -> DataFrame:
    """Object records of the chains that complete, with their page tags."""
    status = chain_status(pages)
    used = chain_pages_used(pages, status).where(F.col("reason").isNull())
    return explode_objects(
        used,
        "job_id",
        "chain_id",
        "page_id",
        "request_seq",
        "offset_param",
        "page_param",
        "cursor_param",
        "paging",
    )


def paged_records(spark: SparkSession, folder: str, paging: str, tag: Column, tag_name: str) -> DataFrame:
    recs = chain_records(all_chain_pages(spark, folder)).where(F.col("paging") == paging)
    return recs.select(
        "job_id",
        "chain_id",
        F.col("request_seq").cast("int").alias("request_seq"),
        tag.alias(tag_name),
        F.col("element_no").cast("int").alias("element_no"),
        object_id(F.col("entries")).alias("id"),
    )


def rest_offset_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of offset-paged chains, tagged with their page's offset."""
    return paged_records(spark, folder, "offset", F.col("offset_param").cast("long"), "source_offset")


def rest_numbered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of page-numbered chains, tagged with their page number."""
    return paged_records(spark, folder, "page", F.col("page_param").cast("int"), "source_page")


def rest_cursor_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of cursor-paged chains, tagged with the cursor sent for their page."""
    return paged_records(spark, folder, "cursor", F.col("cursor_param").cast("string"), "source_cursor")


def indexed_chain_records(pages: DataFrame) -> DataFrame:
    """Chain records with ``record_index``: numbered from 0 per job by chain,
    request and array position. Page starts come from a two-level prefix sum
    over the pages, so no job is numbered by a single task. ``text`` is the
    record's own text, where its page has one."""
    status = chain_status(pages)
    used = chain_pages_used(pages, status).where(F.col("reason").isNull())
    used = exclusive_prefix_sum(
        used,
        ["job_id"],
        ["chain_id", "request_seq"],
        [F.col("chain_id"), F.floor(F.col("request_seq") / F.lit(4096))],
        F.coalesce(F.col("n_obj"), F.lit(0)),
        "page_base",
    )
    recs = explode_objects(used, "job_id", "chain_id", "page_id", "request_seq", "page_base", "texts")
    recs = recs.withColumn("text", F.get("texts", F.col("element_no")))
    return recs.withColumn("record_index", F.col("page_base") + F.col("ordinal")).drop("page_base", "texts")


def json_records(pages: DataFrame) -> DataFrame:
    """One row per object element of every ok reply: keys, null keys, big integers."""
    recs = explode_objects(pages.where(F.col("outcome") == "ok"), "page_id")
    entries = F.col("entries")
    return recs.select(
        "page_id",
        F.col("element_no").cast("int").alias("element_no"),
        F.array_sort(F.map_keys(entries)).alias("keys"),
        F.array_sort(F.map_keys(F.map_filter(entries, lambda k, v: variant_kind(v) == "null"))).alias(
            "null_keys"
        ),
        F.size(F.filter(F.map_values(entries), is_big_int)).cast("int").alias("big_ints"),
        "duplicate_keys",
    )


def all_unwrapped(spark: SparkSession, folder: str) -> DataFrame:
    return unwrapped_pages(tables.read(spark, folder, "api_pages"), tables.read(spark, folder, "jobs"))


def json_to_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each unwrapped JSON object as a record: its keys, null keys and big integers."""
    return json_records(all_unwrapped(spark, folder))


def top_level_values(pages: DataFrame) -> DataFrame:
    recs = explode_objects(pages.where(F.col("outcome") == "ok"), "page_id")
    return recs.select(
        "page_id",
        F.col("element_no").cast("int").alias("element_no"),
        F.explode(F.col("entries")).alias("key_name", "value"),
    )


def is_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Kind and emptiness of every top-level value of REST records."""
    vals = top_level_values(all_unwrapped(spark, folder))
    return vals.select(
        "page_id",
        "element_no",
        "key_name",
        variant_kind(F.col("value")).alias("kind"),
        variant_is_empty(F.col("value")).alias("empty"),
    )


def computed_once(value: Column, use) -> Column:
    """``use(value)``; ``value`` is computed once, even where a lambda inside ``use`` reads it for each element."""
    return F.transform(F.array(value), use)[0]


def value_texts(pages: DataFrame) -> DataFrame:
    """Text form of every top-level value; arrays and objects keep their source's key order.

    Parsed objects hold their keys sorted, so nested values are read again
    from the record array's own text, which is cut into elements once a page.
    Each record gets its own text and each value its own part of it before
    they become rows: a page's rows are held together, so none may carry the
    text of the whole page.
    """
    texts = F.from_json(json_text_at(F.col("body"), F.col("array_path")), "array<string>")

    def with_text(texts):
        return F.transform(
            "objects", lambda o: F.struct(o["element_no"], o["entries"], F.get(texts, o["element_no"]).alias("text"))
        )

    recs = (
        pages.where(F.col("outcome") == "ok")
        .select("job_id", "page_id", F.explode(computed_once(texts, with_text)).alias("o"))
        .select("job_id", "page_id", F.col("o.element_no").cast("int").alias("element_no"), "o.entries", "o.text")
    )

    def with_written(written):
        def value(e):
            kind = F.schema_of_variant(e["value"])
            last = F.try_element_at(F.filter(written, lambda w: w["key"] == e["key"]), F.lit(-1))["value"]
            nested = kind.startswith("ARRAY") | kind.startswith("OBJECT")
            return F.struct(e["key"].alias("key_name"), e["value"].alias("value"), F.when(nested, last).alias("written"))

        return F.transform(F.map_entries("entries"), value)

    written = F.map_entries(F.from_json("text", "map<string,string>"))
    vals = recs.select("job_id", "page_id", "element_no", F.inline(computed_once(written, with_written)))
    nested = variant_kind(F.col("value")).isin("array", "object")
    text = F.when(nested, json_text_at(F.col("written"), F.lit("$"))).otherwise(variant_text(F.col("value")))
    return vals.select(
        "job_id", "page_id", "element_no", "key_name", text.alias("text"), variant_is_empty(F.col("value")).alias("empty")
    )


def as_string(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text form of every top-level value of REST records."""
    return value_texts(all_unwrapped(spark, folder)).drop("job_id", "empty")
