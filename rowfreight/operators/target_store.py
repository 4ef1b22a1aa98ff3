"""The target of keyed syncs as numbered versions, of which readers see whole ones only.

A version is a folder that holds the target's rows, what happened to every
export row, and counts. It is written first and then named by one row in the
table ``versions``; until that row is there, readers go on with the version
before. A version that was cut off while it was written is never named, and the
next sync writes under a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowfreight.operators import sync as S

VERSIONS = "version int, place string, rule string, export_print bigint, rows bigint, rejected bigint, written_at timestamp"
FULL = "full"


class Versions:
    """The numbered versions below ``folder``; made when it is not there yet."""

    def __init__(self, spark: SparkSession, folder: str, key: str = "external_id"):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key
        spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{self.folder}/versions")

    def versions(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS).parquet(f"{self.folder}/versions")

    def _version(self, version: int | None = None):
        named = self.versions() if version is None else self.versions().where(F.col("version") == version)
        return named.orderBy(F.col("version").desc()).first()

    def _found(self, version: int | None = None):
        found = self._version(version)
        if found is None:
            raise ValueError(f"{self.folder} holds no version" + ("" if version is None else f" {version}"))
        return found

    def _next(self) -> tuple[int, str]:
        """The next version's number and its new folder."""
        last = self._version()
        number = (last.version if last else 0) + 1
        return number, f"v{number:06d}-{uuid.uuid4().hex}"

    def _name(self, number: int, place: str, rule: str, export_print: int | None, rows: int, rejected: int) -> int:
        """Make the version written to ``place`` the current one."""
        row = self.spark.createDataFrame([(number, place, rule, export_print, rows, rejected, None)], VERSIONS)
        row.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
        return number


class TargetStore(Versions):
    """A target whose every version is written whole."""

    def read(self, part: str = "rows", version: int | None = None) -> DataFrame:
        """``rows``, ``actions`` or ``counts`` of the current version or of ``version``."""
        return self.spark.read.parquet(f"{self.folder}/{self._found(version).place}/{part}")

    def rejects(self, version: int | None = None) -> DataFrame:
        """Export rows that a sync set aside, with the reason."""
        return self.read("actions", version).where("action = 'rejected'")

    def publish(
        self, rows: DataFrame, actions: DataFrame | None = None, rule: str = FULL, export_print: int | None = None
    ) -> int:
        """Write a new version and make it the current one; returns its number."""
        number, place = self._next()
        path = f"{self.folder}/{place}"
        rows.write.parquet(f"{path}/rows")
        if actions is None:
            none = F.lit(None).cast("string")
            actions = rows.limit(0).select(F.lit(0).cast("long").alias("row_id"), self.key, none.alias("action"), none.alias("error"))
        actions.write.parquet(f"{path}/actions")
        counts = self.spark.read.parquet(f"{path}/actions").groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.parquet(f"{path}/counts")
        rejected = self.spark.read.parquet(f"{path}/counts").where("action = 'rejected'").agg(F.sum("rows")).first()[0] or 0
        total = self.spark.read.parquet(f"{path}/rows").count()
        return self._name(number, place, rule, export_print, total, rejected)

    def sync(self, export: DataFrame, rule: str, start: DataFrame | None = None) -> int:
        """Apply ``export`` by ``rule`` (full, skip, update or error); returns the current version.

        A store without a version takes ``start`` as the target, which is read where it
        lies and not copied. Rows taken from the export carry their ``row_id``.
        An export that the current version already holds by the same rule
        writes nothing, so a sync that is started again changes nothing.
        """
        cols = ["row_id", self.key, *S.VALUE_COLUMNS]
        seen = export.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in cols]))).first()
        export_print = hash((seen[0], seen[1] or 0)) if seen[0] else 0
        last = self._version()
        if last and (last.rule, last.export_print) == (rule, export_print):
            return last.version
        if rule == FULL:
            actions = export.select("row_id", self.key, F.lit("inserted").alias("action"), F.lit(None).cast("string").alias("error"))
            return self.publish(S.export_rows(export, self.key), actions, rule, export_print)
        target = start if last is None and start is not None else self.read()
        actions = S.export_actions(export, target, rule, self.key).select("row_id", self.key, "action", "error")
        rows = {"skip": S.sync_skip, "update": S.sync_update, "error": lambda *a: S.sync_error(*a)[1]}[rule](export, target, self.key)
        return self.publish(rows, actions, rule, export_print)
