"""A namespace of stored tables in one shared folder.

Tables are Parquet folders registered in the session catalog. The folders
are the lasting record: a session whose catalog is empty finds the tables
that earlier sessions stored and registers them again. Replacing a table
writes a new version beside the old one, which counts only once it is
complete, so a failed write keeps what was there. Old versions stay on disk.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import fresh_workspace, workspace

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class Warehouse:
    """Stored tables of one namespace under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None,
                 refresh_reads: bool = False):
        self.spark = spark
        self.database = _check_name(database)
        self.root = root or workspace(spark, "warehouse", database)
        self.refresh_reads = refresh_reads
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    def bound_to(self, spark: SparkSession) -> "Warehouse":
        """The same namespace used from another session (a stream's micro-batch session).

        Tables there may have been written by other sessions, whose writes
        do not refresh this session's file listings, so reads refresh first.
        """
        return Warehouse(spark, self.database, self.root, refresh_reads=True)

    def refresh(self, name: str) -> None:
        """Drop this session's cached file listing of a table written elsewhere."""
        self.spark.catalog.refreshTable(self.qualified(name))

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty namespace in a folder of its own, for one run of a job."""
        database = f"{_check_name(label)}_{uuid.uuid4().hex[:10]}"
        return cls(spark, database, fresh_workspace(spark, label))

    def qualified(self, name: str) -> str:
        return f"{self.database}.{_check_name(name)}"

    def path(self, name: str) -> str:
        return posixpath.join(self.root, _check_name(name))

    def exists(self, name: str) -> bool:
        """Whether the table is stored, by this session or an earlier one."""
        return self.spark.catalog.tableExists(self.qualified(name)) or self._register_stored(name)

    def _versions(self, name: str) -> list[tuple[str, bool]]:
        """The table's version folders, oldest first, and whether each is complete."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(path):
            return []
        folders = [f.getPath() for f in files.listStatus(path) if f.getPath().getName().startswith("v")]
        done = self.spark._jvm.org.apache.hadoop.fs.Path
        return sorted((f.getName(), files.exists(done(f, "_SUCCESS"))) for f in folders)

    def _new_version(self, name: str) -> str:
        versions = self._versions(name)
        number = int(versions[-1][0][1:9]) + 1 if versions else 1
        return posixpath.join(self.path(name), f"v{number:08d}-{uuid.uuid4().hex[:8]}")

    def _register_stored(self, name: str) -> bool:
        complete = [version for version, done in self._versions(name) if done]
        if not complete:
            return False
        table, path = self.qualified(name), posixpath.join(self.path(name), complete[-1])
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        known = {c.name.lower(): c.isPartition for c in self.spark.catalog.listColumns(table)}
        written = self.spark.read.option("mergeSchema", "true").parquet(path)
        added = ", ".join(f"`{c}` {t}" for c, t in written.dtypes if c.lower() not in known)
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
        if any(known.values()):
            self.spark.catalog.recoverPartitions(table)
        return True

    def table(self, name: str) -> DataFrame:
        """The stored table (its listing refreshed first when reads may be stale)."""
        self.exists(name)
        if self.refresh_reads:
            self.refresh(name)
        return self.spark.table(self.qualified(name))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Create or replace a table from a query in one write; nothing of the old one is left in it."""
        writer = df.write.mode("overwrite").format("parquet").option("path", self._new_version(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # A static write marks its folder as complete; the mode must not stick to the table.
        mode = self.spark.conf.get(_OVERWRITE_MODE)
        self.spark.conf.set(_OVERWRITE_MODE, "static")
        try:
            writer.saveAsTable(self.qualified(name))
        finally:
            self.spark.conf.set(_OVERWRITE_MODE, mode)
        return self.table(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append a batch without deduplication; creates the table if absent."""
        if not self.exists(name):
            return self.replace(df, name)
        target = self.table(name)
        df.select(*target.columns).write.insertInto(self.qualified(name))
        return self.table(name)

    def ensure(self, name: str, ddl: str, comments: dict[str, str] | None = None,
               partition_by: list[str] | None = None) -> DataFrame:
        """Create a typed, described table if absent (``ddl`` is a column list)."""
        if not self.exists(name):
            cols = []
            for field in [f.strip() for f in re.split(r",(?![^(]*\))", ddl)]:
                col = field.split()[0]
                text = (comments or {}).get(col)
                cols.append(f"{field} COMMENT '{text}'" if text else field)
            part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({', '.join(cols)}) USING parquet"
                f"{part} LOCATION '{self._new_version(name)}'")
        return self.table(name)

    def truncate_and_fill(self, df: DataFrame, name: str) -> DataFrame:
        """Empty the (staging) table and refill it with one batch."""
        target = self.table(name)
        df.select(*target.columns).write.insertInto(self.qualified(name), overwrite=True)
        return self.table(name)

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Expose a model as a view without storing it."""
        view = f"{self.database}__{_check_name(name)}"
        df.createOrReplaceTempView(view)
        return self.spark.table(view)
