"""Reading the text tables, and intermediate tables of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read again.

    It cuts the lineage, so a lost executor costs a reread of files that all
    executors can reach, not a recomputation.  Spark deletes the shuffle files
    of a finished job when the JVM has collected the job's plan, so it is asked
    to collect here; else the files of all steps would add up.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with whole rows in ``row``, beside ``doc_id`` and ``text``, so that no name can clash.

    Rows without an id get one made from their text: equal texts share it.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("doc_id"), "text")
