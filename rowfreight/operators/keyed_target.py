"""A large keyed target that syncs rewrite only in part.

Rows are dealt by key into ``parts``, the units that a sync compares and rewrites,
and within each part into Spark buckets. Every version lists the parts it
consists of, with the folder each was written to and a digest of its keys and
values. A sync

1. writes the export's last row per key in the same layout,
2. compares digests, and rows only in parts whose digests differ,
3. rewrites the parts that hold a new or changed key, and takes over the others.

Target and export share their buckets, so the target is never shuffled after it
was loaded. A version is read as a bucketed table of the session's catalog whose
partitions lie where they were written; dropping that table deletes no data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.operators import sync as S
from rowfreight.operators.target_store import Versions

DIGESTS = "part int, place string, rows bigint, first_sum decimal(30,0), second_sum decimal(30,0)"


class KeyedTarget(Versions):
    """Versions of a target with one row per non-blank ``key``.

    A row's ``row_id`` is that of the export row that last changed it, null since
    the target was loaded. ``parts`` and ``buckets`` (default: the cores of the
    session) are set when the store is made and kept from then on; a part
    should take minutes to rewrite and a bucket of it fit in a task's memory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str = "external_id", parts: int = 16, buckets: int | None = None
    ):
        super().__init__(spark, folder, key)
        wanted = spark.createDataFrame(
            [(parts, buckets or spark.sparkContext.defaultParallelism)], "parts int, buckets int"
        )
        wanted.coalesce(1).write.mode("ignore").parquet(f"{self.folder}/layout")
        self.parts, self.buckets = spark.read.parquet(f"{self.folder}/layout").first()
        self.columns = [key, *S.VALUE_COLUMNS, "row_id"]

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part")

    def _write(self, rows: DataFrame, path: str, by_part: bool = True) -> str:
        """Write ``rows``, which carry their ``part``, to ``path``; returns the table to read them by."""
        table = f"rows_{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key)
        writer = writer.partitionBy("part") if by_part else writer
        writer.option("path", path).saveAsTable(table)
        return table

    def _drop(self, *tables: str) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")

    def _digests(self, rows: DataFrame) -> DataFrame:
        """Row count and two sums of row hashes per part: equal rows in any order give equal digests."""
        values = [x for c in (self.key, *S.VALUE_COLUMNS) for x in (F.col(c), F.col(c).isNull())]
        sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
        return rows.groupBy("part").agg(
            F.count(F.lit(1)).alias("rows"), sums[0].alias("first_sum"), sums[1].alias("second_sum")
        )

    def digests(self, version: int | None = None) -> DataFrame:
        """The parts of a version: where each lies, its rows and its digest."""
        return self.spark.read.schema(DIGESTS).parquet(f"{self.folder}/{self._found(version).place}/digests")

    def _publish(self, number: int, place: str, table: str, kept: DataFrame | None, rule: str, rejected: int) -> int:
        """Name a version made of the parts just written and of the ``kept`` ones."""
        parts = self._digests(self.spark.table(table)).withColumn("place", F.lit(place))
        parts = parts.unionByName(kept) if kept is not None else parts
        path = f"{self.folder}/{place}/digests"
        parts.select("part", "place", "rows", "first_sum", "second_sum").coalesce(1).write.parquet(path)
        total = self.spark.read.schema(DIGESTS).parquet(path).agg(F.sum("rows")).first()[0] or 0
        return self._name(number, place, rule, None, total, rejected)

    def load(self, target: DataFrame) -> int:
        """Replace the target by ``target`` (one row per key); the only step that shuffles all of it."""
        number, place = self._next()
        rows = target.select(self.key, *S.VALUE_COLUMNS, F.lit(None).cast("long").alias("row_id"), self._part())
        table = self._write(rows.repartition(self.buckets, self.key), f"{self.folder}/{place}/rows")
        self._publish(number, place, table, None, "full", 0)
        self._drop(table)
        return number

    def table(self, version: int | None = None) -> str:
        """The catalog table of a version, bucketed by key and partitioned by part."""
        found = self._found(version)
        name = f"target_{found.place.replace('-', '_')}"
        columns = ", ".join(f"`{c}` {'bigint' if c == 'row_id' else 'string'}" for c in self.columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, part int) USING parquet PARTITIONED BY (part) "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.folder}/{found.place}/rows'"
        )
        places = self.digests(found.version).select("part", "place").collect()  # one row per part
        if places:
            listed = " ".join(f"PARTITION (part={p}) LOCATION '{self.folder}/{at}/rows/part={p}'" for p, at in places)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {listed}")
        return name

    def read(self, version: int | None = None) -> DataFrame:
        return self.spark.table(self.table(version)).select(*self.columns)

    def changes(self, version: int | None = None) -> DataFrame:
        """Keys that the sync behind a version found new or changed, and in which columns."""
        schema = f"`{self.key}` string, row_id bigint, change string, changed_columns array<string>"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{self._found(version).place}/changes")

    def rejects(self, version: int | None = None) -> DataFrame:
        """Export rows that the sync behind a version set aside."""
        return self.spark.read.parquet(f"{self.folder}/{self._found(version).place}/rejected")

    def update(self, export: DataFrame) -> int:
        """Apply the last export row of every key as a new version; returns its number.

        Rows without a usable key are set aside. An export that changes nothing
        gives a version that consists of the parts of the one before.
        """
        old, known = self.spark.table(self.table()), self.digests()
        number, place = self._next()
        path = f"{self.folder}/{place}"
        missing = export.where(S.blank_key(F.col(self.key))).select("row_id", self.key, F.lit(S.MISSING_KEY).alias("error"))
        missing.write.parquet(f"{path}/rejected")
        rejected = self.spark.read.parquet(f"{path}/rejected").count()

        latest = S.last_per_key(S.keyed_export(export, self.key), self.key).select(*self.columns, self._part())
        staged = self._write(latest.repartition(self.buckets, self.key), f"{path}/export")
        same = ["part", "rows", "first_sum", "second_sum"]
        differing = self._digests(self.spark.table(staged)).join(known, same, "left_anti")
        differing = [r.part for r in differing.select("part").collect()]  # at most one row per part

        found = self.changed_rows(self.spark.table(staged), old, differing)
        changed = self._write(found, f"{path}/changes", by_part=False)  # read whole, so in few files
        touched = [r.part for r in self.spark.table(changed).select("part").distinct().collect()]
        written = self._write(self.merged_rows(self.spark.table(changed), old, touched), f"{path}/rows")
        self._publish(number, place, written, known.where(~F.col("part").isin(touched)), "update", rejected)
        self._drop(staged, changed, written)
        return number

    def changed_rows(self, latest: DataFrame, old: DataFrame, parts: list[int]) -> DataFrame:
        """New and changed rows of ``latest`` within ``parts``; both sides are in the store's layout."""
        inside = F.col("part").isin(parts)
        return S.changed_rows(latest.where(inside), old.where(inside).drop("part"), self.key)

    def merged_rows(self, changed: DataFrame, old: DataFrame, parts: list[int]) -> DataFrame:
        """The rows of ``parts`` after ``changed`` replaced or joined those of ``old``."""
        columns = [*self.columns, "part"]
        kept = old.where(F.col("part").isin(parts)).join(changed.select(self.key), self.key, "left_anti")
        return kept.select(*columns).unionByName(changed.select(*columns))
