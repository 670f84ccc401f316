"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_json_settings(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key parse, the last value winning.

    Broker bodies sometimes repeat a key; rejecting them would mark valid
    responses as malformed.
    """
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session.  Where nothing is configured, a local run gets a
    fresh local folder; a cluster, whose machines could not share one, an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        if not root:
            root = tempfile.mkdtemp(prefix="tickbar-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tickbar-{purpose}-{uuid.uuid4().hex[:12]}"


#: Session setting: partitions to spread the CPU-heavy landed tables over.
SPREAD_SETTING = "spark.tickbar.spreadPartitions"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows with heavy work over as many partitions as the session asks for.

    A landed table of one small file scans as a single split, and its JSON
    bodies are then parsed on one core.  ``spark.tickbar.spreadPartitions``
    spreads the rows first.  Unset, as it should be for tables of many files,
    every table keeps its own splits.
    """
    wanted = spread_partitions(df.sparkSession)
    return df.repartition(wanted) if wanted and not df.isStreaming else df


def spread_partitions(spark: SparkSession) -> int | None:
    """The partitions that the session asks for, if any."""
    wanted = spark.conf.get(SPREAD_SETTING, None)
    return int(wanted) if wanted else None
