"""Lake objects: JSON-lines export under a prefix and key, confirmed by reading back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def object_key(prefix: str, key: str) -> str:
    """Join a prefix and a key with one '/', each without outer slashes."""
    parts = [p.strip("/") for p in (prefix, key)]
    return "/".join(p for p in parts if p)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def export_objects(spark: SparkSession, df: DataFrame, lake_root: str, prefix: str, key: str) -> DataFrame:
    """Write rows as UTF-8 JSON lines under ``lake_root/prefix/key`` and confirm them.

    Fails when the path is missing afterwards or holds a different number of
    objects.  Returns the objects read back with the input's column types.
    """
    target = f"{lake_root.rstrip('/')}/{object_key(prefix, key)}"
    (
        df.write.mode("overwrite")
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .json(target)
    )
    if not path_exists(spark, target):
        raise RuntimeError(f"export path {target} was not created")
    back = (
        spark.read.schema(df.schema)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .json(target)
    )
    written = back.count()
    expected = df.count()
    if written != expected:
        raise RuntimeError(f"export wrote {written} objects, expected {expected}")
    return back.select(*[F.col(c) for c in df.columns])
