"""Session settings, shared workspace and size-checked broadcasts."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast to every task; larger
# inputs fall back to a shuffle join chosen by the optimizer.
BROADCAST_ROW_LIMIT = 100_000

# What a Python worker is handed at a time.
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Times are wall-clock values without zone, so the session runs in UTC to
    keep date arithmetic free of daylight-saving shifts. Adaptive execution
    coalesces small shuffle partitions and splits skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting (tests, notebooks) gets a fresh
    folder of its own; a cluster session must configure it, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="cabflow-")
        sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "cabflow", *parts)


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job."""
    return workspace(spark, "runs", f"{label}-{uuid.uuid4().hex[:12]}")


_SMALL: dict[tuple[int, int, int], bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after proving the side is small.

    Counting a lookup is one cheap job, remembered per session and plan
    (the choice only affects speed, never results); beyond the bound the
    plain DataFrame is returned and the optimizer shuffles instead.
    """
    key = (id(df.sparkSession), df.semanticHash(), max_rows)
    small = _SMALL.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SMALL[key] = small
    return F.broadcast(df) if small else df


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Pandas UDFs pickle references to functions of this package; executors
    import it from a zip shipped with ``addPyFile`` (on a cluster, passing
    the same zip with ``--py-files`` does the same).
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_cabflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cabflow-code-"), "cabflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._cabflow_shipped = True


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package, and hand texts over in small batches so that workers stay small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
