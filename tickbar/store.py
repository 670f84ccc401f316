"""Stored tables of the collector: snapshots, the stage and the bar history.

Tables are Parquet folders under one root, registered in the session catalog
so that partitions can be listed, replaced and dropped with Spark's own DDL.
Every replacement is first written to a scratch folder of the same run, so a
plan that reads a table can safely replace it and a retried write can finish
from the scratch copy.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.session import run_folder
from tickbar.sources.lake import path_exists

log = logging.getLogger(__name__)


class EmptySnapshotError(RuntimeError):
    """A replacement snapshot had no rows; the stored table was kept."""


class TableStore:
    """Named Parquet tables under ``root``; ``root`` should be shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "tickbar"):
        self.spark = spark
        self.root = (root or run_folder(spark, "store")).rstrip("/")
        # Catalog names follow the root, so every store over the same folder
        # sees the same tables.
        digest = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:10]
        self.prefix = re.sub(r"[^0-9a-zA-Z_]", "_", f"{prefix}_{digest}")
        self._scratch = f"{self.root}/_scratch"

    # -- names ------------------------------------------------------------ #
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def exists(self, name: str) -> bool:
        return self._attach(name)

    def read(self, name: str) -> DataFrame:
        self._attach(name)
        return self.spark.table(self.table(name))

    def _attach(self, name: str) -> bool:
        """Register a table folder written by an earlier session, if the catalog lacks it.

        Partitions are recovered from the folder layout, without those that
        retention dropped: their files stay, and the store keeps a record.
        """
        table = self.table(name)
        if self.spark.catalog.tableExists(table):
            return True
        if not path_exists(self.spark, self.path(name)):
            return False
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{self.path(name)}'")
        if self.spark.sql(f"DESCRIBE TABLE {table}").where("col_name = '# Partition Information'").count():
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
            self._drop(name, self._dropped_days(name))
        return True

    # -- dropped partitions ------------------------------------------------ #
    def _record(self, name: str, days: list, dropped: bool) -> None:
        """Note that days were dropped, or written again."""
        rows = [(d, dropped, time.time_ns()) for d in days]
        df = self.spark.createDataFrame(rows, "partition_date date, dropped boolean, at long")
        df.coalesce(1).write.mode("append").parquet(self.path(f"_dropped/{name}"))

    def _dropped_days(self, name: str) -> list:
        path = self.path(f"_dropped/{name}")
        if not path_exists(self.spark, path):
            return []
        last = self.spark.read.parquet(path).groupBy("partition_date").agg(F.max_by("dropped", "at").alias("dropped"))
        return day_values(last.where("dropped"))

    def write_report(self, name: str, rows: DataFrame) -> int:
        """Make the table exactly ``rows``, which may be none, and return their number."""
        staged = self.materialize(rows)
        staged.write.mode("overwrite").option("path", self.path(name)).saveAsTable(self.table(name))
        return staged.count()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh scratch folder of this run and read it back."""
        path = f"{self._scratch}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # -- whole-table snapshots ------------------------------------------ #
    def replace(self, name: str, snapshot: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Make the table exactly ``snapshot``; refuse an empty one and keep the old rows."""
        staged = self.materialize(snapshot)
        if staged.isEmpty():
            log.warning("refusing an empty snapshot for %s; the stored rows stay", name)
            raise EmptySnapshotError(name)
        writer = staged.write.mode("overwrite").option("path", self.path(name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(name))
        return self.read(name)

    def replace_or_keep(self, name: str, snapshot: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Like :meth:`replace`, returning False instead of raising on an empty snapshot."""
        try:
            self.replace(name, snapshot, partition_by)
            return True
        except EmptySnapshotError:
            return False

    # -- partitioned tables ----------------------------------------------- #
    def create_partitioned(self, name: str, df: DataFrame, column: str = "partition_date") -> DataFrame:
        """Create (or overwrite) a table partitioned by ``column``."""
        df.write.mode("overwrite").partitionBy(column).option("path", self.path(name)).saveAsTable(self.table(name))
        return self.read(name)

    def partitions(self, name: str) -> DataFrame:
        return self.read(name).select("partition_date").distinct()

    def partition_days(self, name: str) -> list[dt.date]:
        """Days of the table's partitions, from the catalog; no data is read."""
        self._attach(name)
        names = [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.table(name)}").collect()]
        return sorted(dt.date.fromisoformat(d) for d in names if d[:1].isdigit())

    def add_partitions(self, name: str, dates: list) -> list[dt.date]:
        """Create the day partitions that the table lacks, and return their days."""
        missing = sorted(set(dates) - set(self.partition_days(name))) if dates else []
        if missing:
            parts = " ".join(f"PARTITION (partition_date = DATE'{d.isoformat()}')" for d in missing)
            self.spark.sql(f"ALTER TABLE {self.table(name)} ADD IF NOT EXISTS {parts}")
        return missing

    def overwrite_partitions(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the partitions present in ``rows``; others stay untouched.

        Missing partitions are created by the write itself.  The rows are first
        materialized, so they may be computed from the table being rewritten.
        """
        staged = self.materialize(rows.select(*self.read(name).columns))
        conf = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(conf)
        self.spark.conf.set(conf, "dynamic")
        try:
            staged.write.insertInto(self.table(name), overwrite=True)
        finally:
            self.spark.conf.set(conf, before)
        again = sorted(set(self._dropped_days(name)) & set(day_values(staged)))
        if again:
            self._record(name, again, dropped=False)

    def drop_partitions(self, name: str, dates: list) -> None:
        """Remove day partitions from the table, in this session and in later ones."""
        if dates:
            self._record(name, dates, dropped=True)
            self._drop(name, dates)

    def _drop(self, name: str, dates: list) -> None:
        for d in dates:
            self.spark.sql(
                f"ALTER TABLE {self.table(name)} DROP IF EXISTS PARTITION (partition_date = DATE'{d.isoformat()}')"
            )


def day_values(df: DataFrame, column: str = "partition_date") -> list:
    """Distinct day values of a small per-day result, sorted."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
