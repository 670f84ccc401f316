"""Reading the landed tables by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbar.session import spread_for_cpu


# Landed tables whose rows carry heavy per-row work (JSON bodies, quote strings).
CPU_HEAVY = frozenset({"minute_responses", "minute_quotes", "listing_pages", "entity_documents"})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parquet table ``name`` under ``root`` (``root/name.parquet``).

    Tables with heavy per-row work are spread over more partitions when the
    session asks for it (see ``spread_for_cpu``).
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_for_cpu(df) if name in CPU_HEAVY else df


def stream_path(root: str, name: str) -> str:
    """Path a file stream source can watch for table ``name`` under ``root``.

    A streaming file source watches a folder or a glob; a landed table that is
    one file is matched by a glob of its own name.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
