"""Fetching the pages of REST sources with Spark tasks.

A paging run is a chain of requests. Chains are fetched in waves: offsets and
page numbers are known beforehand, so each wave asks for as many pages as all
waves before it; a cursor is only known from the last reply, so such a chain
gets one page a wave. Every wave stores the pages it got before they are read,
in the shape that :mod:`rowfreight.sources.rest_pages` takes, and a fetch that
is started again asks only for pages that the store lacks.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.operators.delivery import Pacer, Reply
from rowfreight.session import config_side, is_2xx, materialize, scratch_path, ship_package
from rowfreight.sources import rest_pages as R

MOST_AHEAD = 256  # pages of one chain that a wave asks for at most
REQUEST = "job_id string, chain_id string, request_seq int, offset_param bigint, page_param int, cursor_param string, limit_param int"
PAGE = f"page_id bigint, {REQUEST}, http_status int, content_type string, body string, fetched_at timestamp"
LOG = "job_id string, chain_id string, request_no int, sent_offset bigint, sent_page int, sent_cursor string, page_id bigint, records int, state string, reason string, next_cursor string"

# Takes requests and returns the pages that were answered (PAGE).
Ask = Callable[[DataFrame], DataFrame]
# Method, address, headers, body and timeout of one request.
Transport = Callable[[str, str, dict[str, str], bytes | None, float], Reply]


@dataclass(frozen=True)
class ApiSource:
    """Where a job's pages are fetched, and what every request carries."""

    url: str
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict)
    params: Mapping[str, str] = field(default_factory=dict)
    body: str | None = None
    offset_param: str = "offset"
    page_param: str = "page"
    cursor_param: str = "cursor"
    limit_param: str = "limit"
    rate: float = 10.0  # requests a second
    timeout: float = 30.0

    def check(self, job_id: str) -> None:
        """Raise ValueError for settings that no request could be made with."""
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"job {job_id}: the source needs an http or https address, not {self.url!r}")
        if self.method.upper() not in ("GET", "POST"):
            raise ValueError(f"job {job_id}: unsupported method {self.method!r}")
        if self.body is not None and self.method.upper() != "POST":
            raise ValueError(f"job {job_id}: only a POST request has a body")
        if self.rate <= 0:
            raise ValueError(f"job {job_id}: the rate must be positive")

    def address(self, paging: Mapping[str, object]) -> str:
        """The address with the fixed parameters and those of ``paging`` that are set, which win."""
        names = {n: getattr(self, n) for n in ("offset_param", "page_param", "cursor_param", "limit_param")}
        sent = {names[n]: str(v) for n, v in paging.items() if v is not None}
        parts = urllib.parse.urlsplit(self.url)
        query = {**dict(urllib.parse.parse_qsl(parts.query, keep_blank_values=True)), **self.params, **sent}
        return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def urllib_transport(method: str, url: str, headers: dict[str, str], body: bytes | None, timeout: float) -> Reply:
    """One request with the standard library; network errors become a reply without status."""
    request = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return Reply(reply.status, reply.read().decode("utf-8", "replace"))
    except urllib.error.HTTPError as e:
        return Reply(e.code, e.read().decode("utf-8", "replace"))
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        return Reply(None, error=str(e))


def over_http(sources: Mapping[str, ApiSource], transport: Transport = urllib_transport, tasks: int = 8) -> Ask:
    """Pages fetched from each job's source; all sources are checked before the first request."""
    for job_id, source in sources.items():
        source.check(job_id)

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacers = {j: Pacer(s.rate / tasks, s.rate / tasks, floor=0) for j, s in sources.items()}
        for frame in frames:
            for r in frame.itertuples(index=False):
                source = sources[r.job_id]
                paging = {n: getattr(r, n) for n in ("offset_param", "page_param", "cursor_param", "limit_param")}
                paging = {n: None if pd.isna(v) else v if isinstance(v, str) else int(v) for n, v in paging.items()}
                pacers[r.job_id].acquire()
                body = None if source.body is None else source.body.encode()
                reply = transport(source.method.upper(), source.address(paging), dict(source.headers), body, source.timeout)
                status = None if reply.status is None else int(reply.status)
                sent = {"job_id": r.job_id, "chain_id": r.chain_id, "request_seq": int(r.request_seq), **paging}
                row = {**sent, "http_status": status, "body": reply.body, "fetched_at": pd.Timestamp.now("UTC").floor("us")}
                yield pd.DataFrame([row]).astype({n: "Int64" for n in ("offset_param", "page_param", "limit_param", "http_status")})

    def ask(requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        schema = f"{REQUEST}, http_status int, body string, fetched_at timestamp"
        pages = requests.repartition(tasks, "chain_id", "request_seq").mapInPandas(fetch, schema)
        return pages.select(
            F.xxhash64("chain_id", "request_seq").alias("page_id"), *requests.columns, "http_status",
            F.lit(None).cast("string").alias("content_type"), "body", "fetched_at",
        )

    return ask


def from_recorded_pages(api_pages: DataFrame) -> Ask:
    """A rehearsal: requests answered by the recorded page with the same values sent, the lowest id if several."""
    sent = ("offset_param", "page_param", "cursor_param")

    def ask(requests: DataFrame) -> DataFrame:
        same = F.col("r.chain_id") == F.col("p.chain_id")
        for name in sent:
            same &= F.col(f"r.{name}").eqNullSafe(F.col(f"p.{name}"))
        stored = api_pages.select("page_id", "chain_id", *sent).alias("p")
        picked = requests.alias("r").join(stored, same).groupBy(*[F.col(f"r.{c}") for c in requests.columns])
        picked = picked.agg(F.min("page_id").alias("page_id"))
        replies = api_pages.select("page_id", "http_status", "content_type", "body", "fetched_at")
        return picked.join(replies, "page_id")

    return ask


class PageStore:
    """Fetched pages in a folder, one part for each wave; made when it is not there yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.path = spark, f"{folder.rstrip('/')}/pages"
        spark.createDataFrame([], f"{PAGE}, wave int").write.mode("ignore").partitionBy("wave").parquet(self.path)

    def append(self, pages: DataFrame, wave: int) -> None:
        pages.withColumn("wave", F.lit(wave)).write.mode("append").partitionBy("wave").parquet(self.path)

    def pages(self, wave: int | None = None) -> DataFrame:
        """All stored pages or those of one wave; a page that a lost task stored twice counts once."""
        every = self.spark.read.schema(f"{PAGE}, wave int").parquet(self.path)
        every = every if wave is None else every.where(F.col("wave") == wave)
        return every.drop("wave")


def _requests(chains: DataFrame) -> DataFrame:
    """The next wave's requests of ``chains`` (``job_id, chain_id, paging, limit, next, cursor``)."""
    ahead = F.when(F.col("paging").isin("offset", "page"), F.least("next", F.lit(MOST_AHEAD))).otherwise(1)
    number = F.explode(F.sequence(F.col("next"), F.col("next") + ahead - 1)).alias("request_seq")
    rows = chains.select("job_id", "chain_id", "paging", "limit", "cursor", number)
    return rows.select(
        "job_id",
        "chain_id",
        "request_seq",
        # A page that is not full ends its chain, so all pages before this one were full.
        F.when(F.col("paging") == "offset", (F.col("request_seq") - 1).cast("long") * F.col("limit")).alias("offset_param"),
        F.when(F.col("paging") == "page", F.col("request_seq")).alias("page_param"),
        F.when(F.col("paging") == "cursor", F.col("cursor")).alias("cursor_param"),
        F.when(F.col("paging") != "none", F.col("limit")).alias("limit_param"),
    )


def page_facts(pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """What each page says by itself: ``page_id, n_obj, next_cursor, fail_reason, stop``."""
    limits = config_side(jobs.select("job_id", F.col("page_limit").alias("limit_param")))
    alone = pages.drop("limit_param").withColumn("chain_id", F.col("page_id").cast("string")).join(limits, "job_id")
    return R.chain_pages(alone, jobs).select("page_id", "n_obj", "next_cursor", "fail_reason", "stop")


def _judged(requests: DataFrame, pages: DataFrame, facts: DataFrame, log: DataFrame) -> DataFrame:
    """Each request with its page's state, up to the one that ends or fails its chain."""
    facts = pages.select("chain_id", "request_seq", "page_id").join(facts, "page_id")
    seen = log.where("next_cursor IS NOT NULL").select("chain_id", "next_cursor").distinct().withColumn("seen", F.lit(True))
    rows = requests.join(facts, ["chain_id", "request_seq"], "left").join(seen, ["chain_id", "next_cursor"], "left")
    reason = F.when(F.col("page_id").isNull(), "no_reply").otherwise(
        F.coalesce("fail_reason", F.when(F.col("seen"), F.lit("repeated_cursor")))
    )
    rows = rows.withColumn("reason", reason)
    state = F.when(F.col("reason").isNotNull(), "failed").when(F.col("stop"), "last").otherwise("more")
    rows = materialize(rows.withColumn("state", state), "answered-requests")
    ends = rows.where("state <> 'more'").groupBy("chain_id").agg(F.min("request_seq").alias("end"))
    return rows.join(ends, "chain_id", "left").where("end IS NULL OR request_seq <= end").select(
        "job_id",
        "chain_id",
        F.col("request_seq").alias("request_no"),
        F.col("offset_param").alias("sent_offset"),
        F.col("page_param").alias("sent_page"),
        F.col("cursor_param").alias("sent_cursor"),
        "page_id",
        F.when(F.col("state") == "failed", 0).otherwise(F.col("n_obj")).cast("int").alias("records"),
        "state",
        "reason",
        "next_cursor",
    )


def fetch_chains(chains: DataFrame, jobs: DataFrame, store: PageStore, ask: Ask, facts: DataFrame | None = None) -> DataFrame:
    """Fetch every chain (``job_id, chain_id``) to its end; returns the log, one row per request.

    ``jobs`` has each job's paging, page limit and paths. Pages with a 2xx
    status are stored as they come and never asked for again; failed
    requests are asked anew by the next fetch. ``facts`` may hold the stored
    ``page_facts`` of all pages that can come, so that no wave reads them again.
    """
    spark = chains.sparkSession
    limits = jobs.select("job_id", F.coalesce("page_limit", F.lit(R.DEFAULT_PAGE_LIMIT)).alias("limit"))
    wrong = limits.where("limit < 1").select("job_id").limit(5).collect()
    if wrong:
        raise ValueError(f"page_limit must be positive: {', '.join(r.job_id for r in wrong)}")
    settings = R.rest_job_settings(jobs).select("job_id", "paging").join(limits, "job_id")
    path = scratch_path(spark, "request-log")
    spark.createDataFrame([], LOG).write.parquet(path)
    start = chains.join(config_side(settings), "job_id").select("*", F.lit(1).alias("next"), F.lit(None).cast("string").alias("cursor"))
    going, wave = materialize(start, "chains"), 1
    while not going.isEmpty():
        requests = materialize(_requests(going), "requests")
        known = store.pages(wave).select("chain_id", "request_seq")
        fresh = materialize(ask(requests.join(known, ["chain_id", "request_seq"], "left_anti")), "fetched").select(*store.pages().columns)
        got = F.coalesce(is_2xx(F.col("http_status")), F.lit(False))
        store.append(fresh.where(got), wave)
        pages = store.pages(wave).join(requests.select("chain_id", "request_seq"), ["chain_id", "request_seq"], "left_semi")
        pages = pages.unionByName(fresh.where(~got))
        read = page_facts(pages, jobs) if facts is None else facts
        log = spark.read.schema(LOG).parquet(path)
        judged = materialize(_judged(requests, pages, read, log), "judged-requests")
        judged.write.mode("append").parquet(path)
        last = judged.groupBy("chain_id").agg(F.max(F.struct("request_no", "state", "next_cursor")).alias("last"))
        last = last.where("last.state = 'more'")
        going = going.drop("next", "cursor").join(last, "chain_id").select(
            "job_id", "chain_id", "paging", "limit", (F.col("last.request_no") + 1).alias("next"), F.col("last.next_cursor").alias("cursor")
        )
        going, wave = materialize(going, "chains"), wave + 1
    return spark.read.schema(LOG).parquet(path).drop("next_cursor")
