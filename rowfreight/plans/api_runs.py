"""REST migration jobs from the first page request to the last delivered record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.plans import delivery_runs as runs
from rowfreight.plans.migrate import Inputs, valid_jobs
from rowfreight.session import materialize, scratch_path
from rowfreight.sources import rest_fetch


def fetch_api_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page request of every valid REST job, answered by the folder's recorded pages."""
    inp = Inputs(spark, folder)
    pages = inp.table("api_pages")
    jobs = inp.jobs.join(valid_jobs(inp, "restapi").select("job_id"), "job_id", "left_semi")
    chains = pages.join(jobs.select("job_id"), "job_id", "left_semi").select("job_id", "chain_id").distinct()
    store = rest_fetch.PageStore(spark, scratch_path(spark, "page-store"))
    facts = materialize(rest_fetch.page_facts(pages, jobs), "page-facts")
    return rest_fetch.fetch_chains(chains, jobs, store, rest_fetch.from_recorded_pages(pages), facts)


def deliver_api_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every REST job delivered against recorded replies: the outcome of each record and failed chain."""
    inp = Inputs(spark, folder)
    log = runs.DeliveryLog(spark, scratch_path(spark, "delivery-log"))
    records = runs.migrated_api_records(inp)
    runs.run_jobs(inp, log, runs.from_recorded_replies(inp.table("api_job_replies")), records, source_type="restapi")
    named = records.withColumnRenamed("source_file", "chain_id")
    sent = runs.sent_outcomes(log.receipts(runs.FIRST_RUN))
    sent = named.select("job_id", "chain_id", "record_index").join(sent, ["job_id", "record_index"])
    unsent = named.where(F.col("error").isNotNull()).select(
        "job_id",
        "chain_id",
        "record_index",
        "batch_number",
        F.when(F.col("record_index").isNull(), "source_failed").otherwise("rejected").alias("outcome"),
        "error",
    )
    return sent.unionByName(unsent).select("job_id", "chain_id", "record_index", "batch_number", "outcome", "error")
