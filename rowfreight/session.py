"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Config tables (jobs, field maps) are broadcast only below this estimated
# size; above it the join falls back to a shuffle join.
CONFIG_BROADCAST_BYTES = 64 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the session names none (local runs and tests), a fresh folder under
    the system temporary directory is registered for this application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        import tempfile

        configured = "file://" + tempfile.mkdtemp(prefix="rowfreight-ckpt-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint folder for a written table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    This cuts the lineage of a multi-stage result that several later steps
    read, so it is computed once; the folder is the shared one the cluster
    names, so the table survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def config_side(df: DataFrame, max_bytes: int = CONFIG_BROADCAST_BYTES) -> DataFrame:
    """Mark a configuration table for broadcast after checking its size.

    Config tables (jobs, field maps) are small by nature, but that is checked
    against the optimizer's estimate, not assumed: above ``max_bytes`` the
    table is returned unmarked and the join is planned as a shuffle join.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def utc_day(col):
    """UTC calendar date of a timestamp column, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def is_2xx(col):
    return col.between(200, 299)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Stages that run Python on executors (sending, user hooks) need it. The
    package is zipped once per application into the checkpoint folder and
    added with ``addPyFile``; an installed package makes this a no-op.
    """
    import io
    import zipfile
    from pathlib import Path

    from pyarrow import fs

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(root.rglob("*.py")):
            z.write(f, f"{root.name}/{f.relative_to(root).as_posix()}")
    target = scratch_path(spark, "pyfiles") + f"/{root.name}.zip"
    filesystem, path = fs.FileSystem.from_uri(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
