"""Delivery accounting: batches, runs, retries, resume, duplicates, checkpoints
and audit events, all derived from the receipts, runs and audit tables.

Per-batch facts come from the batch's deciding attempt; running totals per
run use two-level prefix sums; resumption chains between runs are resolved
with an iterative closure over the (small) runs table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight import tables
from rowfreight.operators import acks as A
from rowfreight.operators.ordinals import exclusive_prefix_sums
from rowfreight.session import config_side, is_2xx, materialize, utc_day

DEFAULT_MAX_ATTEMPTS = 3
DEFAULT_SINCE = "2026-03-01 00:00:00"


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_receipts(tables.read(spark, folder, "delivery_receipts"))


def classified(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "*",
        A.response_class(F.col("http_status")).alias("class"),
        A.retry_after_secs(F.col("retry_after")).alias("retry_after_secs"),
    )


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every attempt's reply classified, with its Retry-After seconds."""
    df = classified(_receipts(spark, folder))
    return df.select("receipt_id", "run_id", "batch_number", "attempt", "class", "retry_after_secs")


def ok_replies(receipts: DataFrame) -> DataFrame:
    return A.with_reply(receipts.where(is_2xx(F.col("http_status"))))


def ack_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record acknowledgements of replies carrying a results array."""
    df = ok_replies(_receipts(spark, folder)).where(F.col("ack_format") == "results")
    df = df.select("receipt_id", "record_indexes", F.explode(A.result_items(F.col("results"))).alias("r"))
    return df.select(
        "receipt_id",
        F.col("r.position").cast("int").alias("position"),
        A.record_at(F.col("record_indexes"), F.col("r.position")).alias("record_index"),
        F.col("r.ok").alias("ok"),
        F.col("r.error").alias("error"),
        F.col("r.returned_id").alias("returned_id"),
    )


def ack_error_list(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledgements of replies carrying an errors array and a created count."""
    df = ok_replies(_receipts(spark, folder)).where(F.col("ack_format") == "errors")
    sent = F.size("record_indexes")
    failed = F.size("errors")
    return df.select(
        "receipt_id",
        sent.cast("int").alias("sent"),
        "created",
        failed.cast("int").alias("failed"),
        (sent - F.col("created") - failed).cast("long").alias("unaccounted"),
        F.transform(
            A.error_items(F.col("errors")),
            lambda e: A.record_at(F.col("record_indexes"), e["index"]),
        ).alias("failed_indexes"),
    )


def ack_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Every 2xx reply's acknowledgement format; unrecognised ones count as delivered."""
    df = ok_replies(_receipts(spark, folder))
    assumed = F.col("ack_format").isin("json", "text")
    return df.select(
        "receipt_id",
        "ack_format",
        assumed.alias("assumed"),
        F.when(assumed, F.size("record_indexes")).cast("int").alias("success"),
        F.when(assumed, F.lit(0)).cast("int").alias("failed"),
    )


def decided_batches(receipts: DataFrame) -> DataFrame:
    """One row per (run_id, batch_number): its deciding attempt and outcome counts."""
    return A.with_counts(A.with_reply(A.deciding_attempts(receipts)))


def stored_decided_batches(receipts: DataFrame) -> DataFrame:
    """:func:`decided_batches` written once below the checkpoint folder, for
    reports that read the batches in several branches (failures, running
    totals, events); replies are then parsed once."""
    return materialize(decided_batches(receipts).drop("reply_body"), "decided-batches")


def batch_rows(decided: DataFrame) -> DataFrame:
    complete = (F.col("failed") == 0) & (F.col("success") == F.col("total"))
    rate = F.when(F.col("total") == 0, F.lit(100.0)).otherwise(
        F.col("success") * F.lit(100.0) / F.col("total")
    )
    return decided.select(
        "run_id",
        "job_id",
        "batch_number",
        "total",
        "success",
        "failed",
        complete.alias("complete"),
        rate.cast("double").alias("success_rate"),
    )


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: records sent, succeeded and failed, completeness and success rate."""
    return batch_rows(decided_batches(_receipts(spark, folder)))


def failure_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each failure's position in its batch turned into the job-wide record index."""
    decided = A.with_reply(A.deciding_attempts(_receipts(spark, folder)))
    return A.failures(decided).drop("returned_id")


def run_totals(decided: DataFrame) -> DataFrame:
    return decided.groupBy("run_id").agg(
        F.sum("success").alias("success"),
        F.sum("failed").alias("load_failed"),
        F.sum(F.col("total") - F.col("success") - F.col("failed")).alias("unaccounted"),
        F.sum("total").alias("sent"),
        F.count_if(F.col("total") - F.col("success") - F.col("failed") < 0).alias("negative_batches"),
    )


def elapsed_secs(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("long")


def job_summaries(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    df = runs.join(run_totals(decided_batches(receipts)), "run_id", "left")
    success = F.coalesce(F.col("success"), F.lit(0)).cast("long")
    load_failed = F.coalesce(F.col("load_failed"), F.lit(0)).cast("long")
    rejected = (F.col("source_records") - F.col("accepted_records")).cast("long")
    processed = success + load_failed + rejected
    return df.select(
        "run_id",
        "job_id",
        processed.alias("processed"),
        success.alias("success"),
        load_failed.alias("load_failed"),
        rejected.alias("rejected"),
        F.when(processed == 0, F.lit(0.0)).otherwise(success * F.lit(100.0) / processed).alias("success_rate"),
        F.col("source_records").cast("long").alias("expected"),
        F.when(F.col("ended_at").isNotNull(), elapsed_secs(F.col("started_at"), F.col("ended_at"))).alias(
            "elapsed_secs"
        ),
        "started_at",
        "ended_at",
    )


def job_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: processed, loaded, failed, rejected, success rate, expected, elapsed."""
    df = job_summaries(tables.read(spark, folder, "job_runs"), _receipts(spark, folder))
    return df.drop("started_at", "ended_at")


def reconciled_runs(runs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every source record of a run accounted for; runs that do not balance are flagged."""
    df = runs.join(run_totals(decided_batches(receipts)), "run_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    rejected = (F.col("source_records") - F.col("accepted_records")).cast("long")
    not_sent = (F.col("accepted_records") - z("sent")).cast("long")
    balanced = (
        F.col("source_records") == z("success") + rejected + z("load_failed") + z("unaccounted") + not_sent
    ) & (z("negative_batches") == 0)
    return df.select(
        "run_id",
        "job_id",
        F.col("source_records").cast("long").alias("source_records"),
        rejected.alias("rejected"),
        z("success").alias("loaded"),
        z("load_failed").alias("failed"),
        z("unaccounted").alias("unaccounted"),
        not_sent.alias("not_sent"),
        balanced.alias("balanced"),
    )


def reconcile_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The service's runs with every source record accounted for."""
    return reconciled_runs(tables.read(spark, folder, "job_runs"), _receipts(spark, folder))


def daily_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and UTC day: attempts, acknowledged records, and replies by class."""
    df = classified(_receipts(spark, folder)).withColumn("day", utc_day(F.col("sent_at")))
    pairs = F.count_distinct(F.col("run_id"), F.col("batch_number"))
    out = df.groupBy("job_id", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("class") == "ok").alias("ok"),
        F.count_if(F.col("class") == "rate_limited").alias("rate_limited"),
        F.count_if(F.col("class") == "fatal").alias("fatal"),
        F.count_if(F.col("class") == "retryable").alias("retryable"),
        F.coalesce(F.sum(F.when(F.col("class") == "ok", F.size("record_indexes"))), F.lit(0))
        .cast("long")
        .alias("records_acked"),
        pairs.alias("_pairs"),
    )
    return out.withColumn(
        "retry_share", (F.col("attempts") - F.col("_pairs")) / F.col("attempts")
    ).drop("_pairs")


def attempt_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: approximate median and 95th percentile of first-to-deciding-attempt time."""
    decided = A.deciding_attempts(_receipts(spark, folder))
    latency = (F.unix_micros("sent_at") - F.unix_micros("first_sent_at")) / F.lit(1e6)
    df = decided.select("job_id", latency.alias("latency"))
    return df.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile_approx("latency", 0.5, 10000).alias("p50_secs"),
        F.percentile_approx("latency", 0.95, 10000).alias("p95_secs"),
    )


def delivery_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's attempts checked against the job's retry policy."""
    receipts = classified(_receipts(spark, folder))
    jobs = tables.read(spark, folder, "jobs").select(
        "job_id", F.coalesce("max_retries", F.lit(DEFAULT_MAX_ATTEMPTS)).cast("int").alias("max_attempts")
    )
    order = F.struct(F.col("attempt"), -F.col("receipt_id"))
    first_wait = F.when(F.col("attempt") == 1, F.coalesce(F.col("retry_after_secs"), F.lit(1)))
    per_batch = receipts.groupBy("run_id", "job_id", "batch_number").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max(F.coalesce(is_2xx(F.col("http_status")), F.lit(False))).alias("delivered"),
        F.max_by("class", order).alias("final_class"),
        F.min(first_wait).cast("long").alias("_first_wait"),
    )
    df = per_batch.join(config_side(jobs), "job_id", "left").withColumn(
        "max_attempts", F.coalesce("max_attempts", F.lit(DEFAULT_MAX_ATTEMPTS))
    )
    stopped = (
        F.when(F.col("delivered"), F.lit("success"))
        .when(F.col("final_class") == "fatal", F.lit("fatal"))
        .when(F.col("attempts") >= F.col("max_attempts"), F.lit("exhausted"))
        .otherwise(F.lit("stopped"))
    )
    return df.select(
        "run_id",
        "job_id",
        "batch_number",
        "attempts",
        "max_attempts",
        "delivered",
        "final_class",
        stopped.alias("stopped_by"),
        F.when(F.col("attempts") > 1, F.col("_first_wait")).alias("first_wait_secs"),
    )


# --- runs and their resumptions -------------------------------------------------


def resume_edges(runs: DataFrame) -> DataFrame:
    """(run_id, parent) for runs that continue an existing run."""
    parents = runs.select(F.col("run_id").alias("parent"))
    return runs.where(F.col("resumed_from").isNotNull()).select(
        "run_id", F.col("resumed_from").alias("parent")
    ).join(parents, "parent")


def ancestor_pairs(runs: DataFrame) -> DataFrame:
    """All (run_id, ancestor) pairs of the resumption relation, transitively.

    Every round joins the known pairs with themselves, which doubles the length
    of the chains they cover, until no pair is new. Each round's small result is
    stored, so plans do not grow with the rounds.
    """
    pairs = materialize(resume_edges(runs).select("run_id", F.col("parent").alias("ancestor")).distinct(), "ancestors")
    known = pairs.count()
    while known:
        further = pairs.select("run_id", F.col("ancestor").alias("_via")).join(
            pairs.select(F.col("run_id").alias("_via"), "ancestor"), "_via"
        )
        pairs = materialize(pairs.unionByName(further.drop("_via")).distinct(), "ancestors")
        before, known = known, pairs.count()
        if known == before:
            break
    return pairs


def acked_batches(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(is_2xx(F.col("http_status"))).select("run_id", "batch_number").distinct()
    )


def planned_batches(runs: DataFrame) -> DataFrame:
    n = F.ceil(F.col("accepted_records") / F.col("batch_size"))
    return runs.where(F.col("accepted_records") > 0).select(
        "run_id", "job_id", F.explode(F.sequence(F.lit(1), n.cast("long"))).alias("batch_number")
    )


def resume_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Planned batches still unacknowledged for every run that no other run resumes."""
    runs = tables.read(spark, folder, "job_runs")
    receipts = _receipts(spark, folder)
    pairs = ancestor_pairs(runs)
    # A batch of a run counts as acknowledged under the run itself or any ancestor.
    scope = runs.select("run_id", F.col("run_id").alias("ack_run")).unionByName(
        pairs.select("run_id", F.col("ancestor").alias("ack_run"))
    )
    acked = scope.join(
        acked_batches(receipts).withColumnRenamed("run_id", "ack_run"), "ack_run"
    ).select("run_id", "batch_number").distinct()
    leaves = runs.join(resume_edges(runs).select(F.col("parent").alias("run_id")), "run_id", "left_anti")
    pending = planned_batches(leaves).join(acked, ["run_id", "batch_number"], "left_anti")
    last = receipts.groupBy("run_id", "batch_number").agg(
        F.max_by("http_status", F.struct("sent_at", "receipt_id")).alias("last_status")
    )
    return pending.join(last, ["run_id", "batch_number"], "left").select(
        "run_id", "job_id", "batch_number", F.col("last_status").cast("int")
    )


def resume_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of each stopped run never acknowledged by it or the runs resuming it."""
    runs = tables.read(spark, folder, "job_runs")
    receipts = _receipts(spark, folder)
    pairs = ancestor_pairs(runs)
    stopped = runs.where(F.col("ended_at").isNull())
    # Acknowledgements under the stopped run or any run that descends from it.
    scope = runs.select("run_id", F.col("run_id").alias("ack_run")).unionByName(
        pairs.select(F.col("ancestor").alias("run_id"), F.col("run_id").alias("ack_run"))
    )
    acked = scope.join(
        acked_batches(receipts).withColumnRenamed("run_id", "ack_run"), "ack_run"
    ).select("run_id", "batch_number").distinct()
    tried = receipts.select("run_id", "batch_number").distinct().withColumn("tried", F.lit(True))
    resumed = resume_edges(runs).select(F.col("parent").alias("run_id")).distinct().withColumn(
        "resumed", F.lit(True)
    )
    pending = planned_batches(stopped).join(acked, ["run_id", "batch_number"], "left_anti")
    return (
        pending.join(tried, ["run_id", "batch_number"], "left")
        .join(resumed, "run_id", "left")
        .select(
            "run_id",
            "job_id",
            "batch_number",
            F.coalesce("tried", F.lit(False)).alias("tried"),
            F.coalesce("resumed", F.lit(False)).alias("resumed"),
        )
    )


def run_families(runs: DataFrame) -> DataFrame:
    """(run_id, family): the original run at the root of each run's resumption chain."""
    pairs = ancestor_pairs(runs)
    roots = pairs.join(
        resume_edges(runs).select(F.col("run_id").alias("ancestor")), "ancestor", "left_anti"
    )
    return runs.select("run_id").join(
        roots.select("run_id", F.col("ancestor").alias("family")), "run_id", "left"
    ).select("run_id", F.coalesce("family", "run_id").alias("family"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Batches acknowledged more than once within a family of resumed runs."""
    runs = tables.read(spark, folder, "job_runs")
    oks = _receipts(spark, folder).where(is_2xx(F.col("http_status")))
    df = oks.join(run_families(runs), "run_id")
    out = df.groupBy("family", "job_id", "batch_number").agg(
        F.count(F.lit(1)).cast("int").alias("acks"),
        F.min("sent_at").alias("first_ack"),
        F.max("sent_at").alias("last_ack"),
        F.array_sort(F.collect_set("run_id")).alias("runs"),
    )
    return out.where(F.col("acks") > 1)


def replay_failed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that failed delivery in each run, for sending again in a new run."""
    decided = A.with_reply(A.deciding_attempts(_receipts(spark, folder)))
    fails = A.failures(decided).where(F.col("record_index").isNotNull())
    return fails.groupBy("run_id", "job_id", "record_index").agg(
        F.max("batch_number").alias("batch_number")
    )


# --- checkpoints rebuilt from receipts --------------------------------------------


def progress_rows(receipts: DataFrame) -> DataFrame:
    """Per batch in batch order: the checkpoint a run would have saved after it."""
    decided = stored_decided_batches(receipts)
    with_ids = A.failures(decided).where(F.col("returned_id").isNotNull()).groupBy(
        "run_id", "batch_number"
    ).agg(F.count(F.lit(1)).alias("ids"))
    df = decided.join(with_ids, ["run_id", "batch_number"], "left").select(
        "run_id",
        "job_id",
        "batch_number",
        F.col("total").cast("long").alias("total"),
        "success",
        "failed",
        F.coalesce("ids", F.lit(0)).cast("long").alias("ids"),
        F.col("sent_at").alias("updated_at"),
    )
    bucket = [F.floor(F.col("batch_number") / F.lit(1 << 16))]
    df = exclusive_prefix_sums(
        df,
        ["run_id"],
        ["batch_number"],
        bucket,
        {"_t": F.col("total"), "_s": F.col("success"), "_f": F.col("failed"), "_i": F.col("ids")},
    )
    return df.select(
        "run_id",
        "job_id",
        "batch_number",
        (F.col("_t") + F.col("total")).alias("last_offset"),
        (F.col("_t") + F.col("total")).alias("processed"),
        (F.col("_s") + F.col("success")).alias("success"),
        (F.col("_f") + F.col("failed")).alias("failed"),
        (F.col("_i") + F.col("ids")).alias("failed_ids"),
        "updated_at",
    )


def checkpoint_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The checkpoint after every batch of every run: offset and running totals."""
    return progress_rows(_receipts(spark, folder)).drop("job_id")


def job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of each job: its most recent run's checkpoint and rate."""
    runs = tables.read(spark, folder, "job_runs")
    latest = runs.groupBy("job_id").agg(
        F.max_by(F.struct("run_id", "started_at", "ended_at"), F.struct("started_at", "run_id")).alias("r")
    ).select("job_id", "r.run_id", "r.started_at", "r.ended_at")
    prog = progress_rows(_receipts(spark, folder))
    last = prog.groupBy("run_id").agg(
        F.max_by(F.struct("last_offset", "processed", "success", "failed", "updated_at"), "batch_number").alias("p")
    )
    df = latest.join(last, "run_id", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col("p." + c), F.lit(0)).cast("long")

    return df.select(
        "job_id",
        "run_id",
        z("last_offset").alias("last_offset"),
        z("processed").alias("processed"),
        z("success").alias("success"),
        z("failed").alias("failed"),
        F.when(z("processed") == 0, F.lit(0.0))
        .otherwise(z("success") * F.lit(100.0) / z("processed"))
        .alias("success_rate"),
        F.col("ended_at").isNull().alias("running"),
        F.coalesce(F.col("p.updated_at"), F.col("started_at")).alias("updated_at"),
    )


# --- audit events ---------------------------------------------------------------


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a 'YYYY-MM-DD HH:MM:SS' UTC time."""
    from datetime import datetime, timezone

    t = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def audit_counts(spark: SparkSession, folder: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Audit events by type after ``since`` (UTC), each stored line counted once."""
    events = tables.read(spark, folder, "audit_events").distinct()
    after = F.unix_micros(F.col("timestamp")) > F.lit(utc_micros(since))
    return events.where(after).groupBy("type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("job_id").alias("jobs"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def failures_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Record failure events grouped by message, with their failed record ids."""
    events = tables.read(spark, folder, "audit_events").distinct().where(F.col("type") == "record_failure")
    return events.groupBy("error").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("run_id").alias("runs"),
        F.array_sort(F.collect_set("record_id")).alias("record_ids"),
    )


TRAIL_COLUMNS = [
    "type",
    "job_id",
    "run_id",
    "timestamp",
    "batch_number",
    "record_index",
    "error",
    "success_count",
    "failure_count",
    "total_processed",
]


def _event(df: DataFrame, **cols: Column) -> DataFrame:
    types = {
        "batch_number": "bigint",
        "record_index": "bigint",
        "error": "string",
        "success_count": "bigint",
        "failure_count": "bigint",
        "total_processed": "bigint",
        "total_success": "bigint",
        "total_failed": "bigint",
        "duration_secs": "bigint",
        "source_type": "string",
        "target_type": "string",
    }
    out = [cols[c].alias(c) if c in cols else F.col(c) for c in ("type", "job_id", "run_id", "timestamp")]
    for name, t in types.items():
        out.append((cols[name] if name in cols else F.lit(None)).cast(t).alias(name))
    return df.select(*out)


def audit_events_from_runs(runs: DataFrame, receipts: DataFrame, jobs: DataFrame) -> DataFrame:
    """The audit log a run should have written, as rows."""
    decided = stored_decided_batches(receipts)
    starts = _event(
        runs.join(config_side(jobs.select("job_id", "source_type")), "job_id", "left"),
        type=F.lit("job_start"),
        timestamp=F.col("started_at"),
        source_type=F.col("source_type"),
        target_type=F.lit("http_bulk"),
    )
    batches_ev = _event(
        decided,
        type=F.lit("batch_complete"),
        timestamp=F.col("sent_at"),
        batch_number=F.col("batch_number"),
        success_count=F.col("success"),
        failure_count=F.col("failed"),
    )
    fails = A.failures(decided).join(
        decided.select("run_id", "batch_number", "sent_at"), ["run_id", "batch_number"]
    )
    fail_ev = _event(
        fails,
        type=F.lit("record_failure"),
        timestamp=F.col("sent_at"),
        record_index=F.col("record_index"),
        error=F.col("error"),
    )
    summary = job_summaries(runs, receipts).where(F.col("ended_at").isNotNull())
    done = _event(
        summary,
        type=F.lit("job_complete"),
        timestamp=F.col("ended_at"),
        total_processed=F.col("processed"),
        total_success=F.col("success"),
        total_failed=F.col("load_failed") + F.col("rejected"),
        duration_secs=F.col("elapsed_secs"),
    )
    return starts.unionByName(batches_ev).unionByName(fail_ev).unionByName(done)


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Start, batch, failure and completion events derived from runs and receipts."""
    ev = audit_events_from_runs(
        tables.read(spark, folder, "job_runs"), _receipts(spark, folder), tables.read(spark, folder, "jobs")
    )
    return ev.select(*TRAIL_COLUMNS)


def write_audit_log(events: DataFrame, path: str) -> None:
    """Append events as JSON lines, one file set per run."""
    events.write.mode("append").partitionBy("run_id").json(path)


def audit_receipt_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Audit batch events cross-checked against receipts, batch by batch."""
    events = tables.read(spark, folder, "audit_events").distinct().where(F.col("type") == "batch_complete")
    latest = F.struct("timestamp", "success_count", "failure_count")
    audit = events.groupBy("run_id", "batch_number").agg(
        F.max_by(F.struct("success_count", "failure_count"), latest).alias("a")
    ).select(
        "run_id",
        "batch_number",
        F.col("a.success_count").alias("audit_success"),
        F.col("a.failure_count").alias("audit_failed"),
        F.lit(True).alias("in_audit"),
    )
    rec = batch_rows(decided_batches(_receipts(spark, folder))).select(
        "run_id",
        "batch_number",
        F.col("success").alias("receipt_success"),
        F.col("failed").alias("receipt_failed"),
        F.lit(True).alias("in_receipts"),
    )
    df = audit.join(rec, ["run_id", "batch_number"], "full_outer")
    state = (
        F.when(F.col("in_receipts").isNull(), F.lit("missing_in_receipts"))
        .when(F.col("in_audit").isNull(), F.lit("missing_in_audit"))
        .when(
            F.col("audit_success").eqNullSafe(F.col("receipt_success"))
            & F.col("audit_failed").eqNullSafe(F.col("receipt_failed")),
            F.lit("match"),
        )
        .otherwise(F.lit("count_mismatch"))
    )
    return df.select(
        "run_id",
        "batch_number",
        state.alias("state"),
        F.col("audit_success").cast("long"),
        F.col("receipt_success").cast("long"),
    )
