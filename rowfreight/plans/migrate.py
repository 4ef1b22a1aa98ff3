"""Migration jobs end to end: parse, map and check, set rejects aside, batch.

Every CSV job's records come from :mod:`rowfreight.sources.csv_lines`, every
REST job's from the paging chains of :mod:`rowfreight.sources.rest_pages`.
Records are mapped by :mod:`rowfreight.operators.mapping`; accepted records
are numbered per job with a two-level prefix sum and cut into batches of the
job's size. Rejects go to a dead-letter table partitioned by job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight import tables
from rowfreight.operators import mapping as M
from rowfreight.operators.ordinals import ordinal_in_order
from rowfreight.session import config_side
from rowfreight.sources import rest_pages as R
from rowfreight.sources.csv_files import malformed_error
from rowfreight.sources.csv_lines import ParsedCsv, parse_csv_lines

DEFAULT_BATCH_SIZE = 100
DEFAULT_KEEP = ["email", "full_name", "name", "external_id"]
DEFAULT_REMOVE = ["password_hash", "phone"]


class Inputs:
    """The service's tables in one folder, read lazily and shared by the steps."""

    def __init__(self, spark: SparkSession, folder: str, element_texts: bool = False):
        """``element_texts`` is for steps that print nested REST values in their source's key order."""
        self.spark = spark
        self.folder = folder
        self.element_texts = element_texts
        self._parsed: ParsedCsv | None = None
        self._pages: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return tables.read(self.spark, self.folder, name)

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def field_maps(self) -> DataFrame:
        return self.table("field_maps")

    @property
    def csv(self) -> ParsedCsv:
        if self._parsed is None:
            self._parsed = parse_csv_lines(self.table("csv_lines"), self.jobs)
        return self._parsed

    @property
    def pages(self) -> DataFrame:
        if self._pages is None:
            self._pages = R.stored_chain_pages(self.table("api_pages"), self.jobs, self.element_texts)
        return self._pages


def csv_mapped(inp: Inputs, include_malformed: bool = False) -> DataFrame:
    """Kept CSV records mapped by their job; malformed ones carry their parse error."""
    recs = inp.csv.records.where("kept")
    if not include_malformed:
        recs = recs.where(~F.col("malformed"))
    recs = recs.select(
        "job_id",
        "record_index",
        F.col("file_path").alias("source_file"),
        "source_line",
        F.col("fields").alias("rec"),
        F.when(F.col("malformed"), malformed_error(F.col("expected"), F.col("found"))).alias("parse_error"),
    )
    return M.apply_mapping(recs, inp.jobs, inp.field_maps, M.STRING_FORM, pre_error="parse_error")


def rest_mapped(inp: Inputs) -> DataFrame:
    """Records of complete REST chains, indexed per job, mapped by their job."""
    recs = R.indexed_chain_records(inp.pages).select(
        "job_id",
        "chain_id",
        "record_index",
        F.col("entries").alias("rec"),
        "text",
        F.when(F.col("duplicate_keys"), F.lit(M.DUPLICATE_KEY)).alias("parse_error"),
    )
    mapped = M.apply_mapping(recs, inp.jobs, inp.field_maps, M.VARIANT_FORM, pre_error="parse_error")

    def printed(target: Column, value: Column) -> Column:
        source = F.get(F.filter("winners", lambda m: m["target"] == target), 0)["source"]
        return R.text_in_source_order(value, R.written_value(F.col("text"), source))

    return mapped.withColumn("mapped", F.transform_values("values", printed))


def mapped_records(inp: Inputs) -> DataFrame:
    """CSV and REST records after mapping: ``mapped`` text values or ``error``."""
    cols = ["job_id", "record_index", "mapped", "error"]
    return csv_mapped(inp).select(*cols).unionByName(rest_mapped(inp).select(*cols))


def map_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's field mapping applied to its CSV and REST records."""
    return mapped_records(Inputs(spark, folder, element_texts=True))


def _mapping_rows(df: DataFrame, form: M.ValueForm) -> DataFrame:
    """One row per (accepted record, mapping entry) with the source value's state."""
    df = df.where(F.col("error").isNull()).select(
        "job_id", "record_index", "rec", F.explode("maps").alias("m")
    )
    present = F.map_contains_key(F.col("rec"), F.col("m.source"))
    value = F.try_element_at(F.col("rec"), F.col("m.source"))
    return df.select(
        "job_id",
        "record_index",
        F.col("m.position").alias("position"),
        F.col("m.target").alias("target_field"),
        F.col("m.default").alias("default_value"),
        F.when(~present, F.lit("absent")).when(form.is_empty(value), F.lit("empty")).alias("state"),
    )


def defaults_used(inp: Inputs) -> DataFrame:
    rows = _mapping_rows(csv_mapped(inp), M.STRING_FORM).unionByName(
        _mapping_rows(rest_mapped(inp), M.VARIANT_FORM)
    )
    return rows.where(F.col("default_value").isNotNull() & F.col("state").isNotNull()).select(
        "job_id",
        "record_index",
        "position",
        "target_field",
        F.col("state").alias("reason"),
        "default_value",
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Where a mapping's default replaced an absent or empty value, per record and field."""
    return defaults_used(Inputs(spark, folder))


def _missing_required(df: DataFrame) -> DataFrame:
    rec = F.col("rec")
    unmapped_reject = (F.col("policy") == "error") & (
        F.size(M.unmapped_names(rec, F.col("sources"))) > 0
    )
    missing = F.filter(
        "maps",
        lambda m: m["required"] & m["default"].isNull() & ~F.map_contains_key(rec, m["source"]),
    )
    out = df.where(~unmapped_reject & (F.size(missing) > 0)).select(
        "job_id", "record_index", F.get(missing, 0)["source"].alias("missing_field")
    )
    return out.withColumn("error", F.concat(F.lit(M.MISSING_REQUIRED), F.col("missing_field")))


def required_rejects(inp: Inputs) -> DataFrame:
    return _missing_required(csv_mapped(inp)).unionByName(_missing_required(rest_mapped(inp)))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Records missing a required field without default, naming the first one."""
    return required_rejects(Inputs(spark, folder))


def _unmapped_counts(df: DataFrame) -> DataFrame:
    names = df.select(
        "job_id", "policy", F.explode(M.unmapped_names(F.col("rec"), F.col("sources"))).alias("field_name")
    )
    return names.groupBy("job_id", "field_name", "policy").agg(F.count(F.lit(1)).alias("records"))


def unmapped_report(inp: Inputs) -> DataFrame:
    counts = _unmapped_counts(csv_mapped(inp)).unionByName(_unmapped_counts(rest_mapped(inp)))
    return counts.select(
        "job_id",
        "field_name",
        "records",
        "policy",
        F.when(F.col("policy") == "error", F.col("records")).otherwise(F.lit(0)).cast("long").alias(
            "rejected_records"
        ),
    )


def unmapped_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Source fields no mapping names: records holding each, and the job's policy."""
    return unmapped_report(Inputs(spark, folder))


def keep_fields(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Accepted records restricted to the ``keep`` names."""
    keep = DEFAULT_KEEP if keep is None else keep
    df = mapped_records(Inputs(spark, folder, element_texts=True)).where(F.col("error").isNull())
    return df.select("job_id", "record_index", M.keep_fields(F.col("mapped"), keep).alias("fields"))


def remove_fields(spark: SparkSession, folder: str, remove: list[str] | None = None) -> DataFrame:
    """Accepted records without the ``remove`` names (sensitive fields)."""
    remove = DEFAULT_REMOVE if remove is None else remove
    df = mapped_records(Inputs(spark, folder, element_texts=True)).where(F.col("error").isNull())
    return df.select("job_id", "record_index", M.remove_fields(F.col("mapped"), remove).alias("fields"))


def transform_chain(spark: SparkSession, folder: str) -> DataFrame:
    """map, remove ['password_hash'], keep the job's targets; plus the all-or-nothing flag."""
    inp = Inputs(spark, folder, element_texts=True)
    df = mapped_records(inp)
    targets = inp.field_maps.groupBy("job_id").agg(
        F.array_distinct(F.collect_list("target_field")).alias("targets")
    )
    df = df.join(config_side(targets), "job_id", "left")
    after_remove = M.remove_fields(F.col("mapped"), ["password_hash"])
    kept = F.map_filter(after_remove, lambda k, v: F.array_contains(F.coalesce("targets", F.array()), k))
    df = df.withColumn("fields", F.when(F.col("error").isNull(), kept))
    failed_jobs = df.groupBy("job_id").agg(F.count_if(F.col("error").isNotNull()).alias("_failed"))
    return df.join(failed_jobs, "job_id").select(
        "job_id", "record_index", "fields", "error", (F.col("_failed") == 0).alias("job_ok")
    )


def payloads(inp: Inputs) -> DataFrame:
    """The JSON object sent for each accepted record (nulls written, no lineage)."""
    csv = csv_mapped(inp).where(F.col("error").isNull())
    rest = rest_mapped(inp).where(F.col("error").isNull())
    cols = ["job_id", "record_index", F.to_json("values").alias("payload")]
    return csv.select(*cols).unionByName(rest.select(*cols))


def records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted, mapped record serialised as the JSON object sent to the target."""
    return payloads(Inputs(spark, folder))


def valid_jobs(inp: Inputs, source_type: str) -> DataFrame:
    v = M.validate_jobs(inp.jobs, inp.field_maps).where("valid").select("job_id")
    return inp.jobs.where(F.col("source_type") == source_type).join(v, "job_id").select(
        "job_id", F.coalesce(F.col("batch_size"), F.lit(DEFAULT_BATCH_SIZE)).cast("long").alias("size")
    )


def validate_job_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Every job checked before it runs, naming the first rule an invalid job breaks."""
    inp = Inputs(spark, folder)
    return M.validate_jobs(inp.jobs, inp.field_maps)


def with_batches(df: DataFrame) -> DataFrame:
    """Number accepted records (``error`` null) from 0 per job in record_index order
    and cut them into batches of ``size``; rejects get no batch."""
    df = ordinal_in_order(df, ["job_id"], "record_index", F.col("error").isNull(), "accepted_no")
    return df.withColumn(
        "batch_number", (F.floor(F.col("accepted_no") / F.col("size")) + 1).cast("long")
    )


def csv_job_records(inp: Inputs) -> DataFrame:
    """Every kept record of every valid CSV job with its outcome and batch."""
    df = csv_mapped(inp, include_malformed=True).join(config_side(valid_jobs(inp, "csv")), "job_id")
    return with_batches(df).withColumn(
        "outcome", F.when(F.col("error").isNull(), F.lit("batched")).otherwise(F.lit("rejected"))
    )


def migrate_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """CSV migration: parse, map and check, set rejects aside, batch in order."""
    df = csv_job_records(Inputs(spark, folder))
    return df.select("job_id", "record_index", "outcome", "error", "batch_number")


def batches(records: DataFrame) -> DataFrame:
    """Delivery batches of accepted records: numbers, sizes and record indexes in order."""
    acc = records.where(F.col("outcome") == "batched")
    return acc.groupBy("job_id", "batch_number").agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.array_sort(F.collect_list("record_index")).alias("record_indexes"),
    )


def batch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid CSV job's accepted records cut into numbered batches."""
    return batches(csv_job_records(Inputs(spark, folder)))


def dead_letters(inp: Inputs) -> DataFrame:
    df = csv_job_records(inp).where(F.col("outcome") == "rejected")
    return df.select("job_id", "record_index", "source_file", "source_line", "error")


def write_dead_letters(rejects: DataFrame, path: str) -> None:
    """Append rejects to the dead-letter table at ``path``, partitioned by job."""
    rejects.write.mode("append").partitionBy("job_id").parquet(path)


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The dead-letter rows: CSV records that failed parsing or mapping, with lineage."""
    return dead_letters(Inputs(spark, folder))


def api_job_records(inp: Inputs) -> DataFrame:
    """Every record of every valid REST job (outcome and batch), plus one
    'source_failed' row per failed chain."""
    valid = config_side(valid_jobs(inp, "restapi"))
    df = rest_mapped(inp).join(valid, "job_id")
    df = with_batches(df).select(
        "job_id",
        "chain_id",
        "record_index",
        F.when(F.col("error").isNull(), F.lit("batched")).otherwise(F.lit("rejected")).alias("outcome"),
        "error",
        "batch_number",
        F.to_json("values").alias("payload"),
    )
    failed = (
        R.chain_status(inp.pages)
        .where(F.col("reason").isNotNull())
        .join(valid, "job_id")
        .select(
            "job_id",
            "chain_id",
            F.lit(None).cast("long").alias("record_index"),
            F.lit("source_failed").alias("outcome"),
            F.col("reason").alias("error"),
            F.lit(None).cast("long").alias("batch_number"),
            F.lit(None).cast("string").alias("payload"),
        )
    )
    return df.unionByName(failed)


def migrate_api_job(spark: SparkSession, folder: str) -> DataFrame:
    """REST migration from stored replies: follow chains, unwrap, map, batch."""
    df = api_job_records(Inputs(spark, folder))
    return df.select("job_id", "chain_id", "record_index", "outcome", "error", "batch_number")


def nested_resolution(inp: Inputs) -> DataFrame:
    """Dotted mapping sources resolved against REST records: literal key first, else the path."""
    recs = R.indexed_chain_records(inp.pages).select("job_id", "record_index", "obj", "entries", "text")
    dotted = inp.field_maps.where(F.col("source_field").contains(".")).select(
        "job_id", "source_field"
    ).distinct()
    df = recs.join(config_side(dotted), "job_id")
    literal = F.map_contains_key(F.col("entries"), F.col("source_field"))
    walked = R.follow_path(F.col("obj"), F.col("source_field"))
    resolved = F.when(literal, F.lit("literal")).when(walked["err"].isNull(), F.lit("path")).otherwise(
        F.lit("absent")
    )
    value = (
        F.when(literal, F.try_element_at(F.col("entries"), F.col("source_field")))
        .when(walked["err"].isNull(), walked["v"])
    )
    steps = F.when(literal, F.array("source_field")).otherwise(R.path_steps(F.col("source_field")))
    written = F.aggregate(steps, F.col("text"), R.written_value)
    return df.select(
        "job_id",
        "record_index",
        "source_field",
        resolved.alias("resolved_by"),
        R.text_in_source_order(value, written).alias("value"),
    )


def map_nested_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Dotted sources such as company.name: a literal key of that name wins, else the nested path."""
    return nested_resolution(Inputs(spark, folder, element_texts=True))


def reject_reason(error: Column) -> Column:
    """The class of a reject message: malformed, missing_required, unmapped, duplicate_key or other."""
    return (
        F.when(error.startswith("Malformed row: "), F.lit("malformed"))
        .when(error.startswith(M.MISSING_REQUIRED), F.lit("missing_required"))
        .when(error.startswith(M.UNMAPPED_REJECT), F.lit("unmapped"))
        .when(error == M.DUPLICATE_KEY, F.lit("duplicate_key"))
        .otherwise(F.lit("other"))
    )


def reject_summary(records: DataFrame) -> DataFrame:
    """Per job and reject class: rejects, the job's records, their share and the first index."""
    per_job = records.groupBy("job_id").agg(F.count(F.lit(1)).alias("records"))
    rejects = records.where(F.col("outcome") == "rejected").groupBy(
        "job_id", reject_reason(F.col("error")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("rejects"), F.min("record_index").alias("first_record_index"))
    return rejects.join(per_job, "job_id").select(
        "job_id",
        "reason",
        "rejects",
        "records",
        (F.col("rejects") / F.col("records")).alias("share"),
        "first_record_index",
    )


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why records of each CSV migration job were set aside, by class of reason."""
    return reject_summary(csv_job_records(Inputs(spark, folder)))
