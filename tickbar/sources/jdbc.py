"""Relational tables over JDBC: write a table, read it back in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_sql_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace a relational table with ``df`` (batched inserts, truncate when possible)."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of a numeric, date or timestamp column.

    The bounds come from the database itself.  Spark's range split is
    half-open at every inner edge and adds the rows whose split column is null
    to the first range, so no row is lost or read twice.
    """
    props = properties or {}
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
        .options(**props)
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if bounds is None or bounds["lo"] is None or num_partitions <= 1:
        return reader.options(**props).load()
    return (
        reader.option("partitionColumn", split_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", num_partitions)
        .options(**props)
        .load()
    )
