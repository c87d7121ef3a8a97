"""Folder operations on the cluster's file system (local, HDFS or object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stored(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read from there.

    With ``keys`` it is stored in buckets of them, so that later joins and groups by
    these columns leave its rows where they are. Spark only knows the buckets of a
    table in its catalog; the entry is dropped again, the returned rows need it no more.
    """
    spark = df.sparkSession
    if not keys:
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    n, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"stored_{uuid.uuid4().hex}"
    # One task writes a whole bucket; rows that already lie so are not moved.
    df.repartition(n, *keys).write.format("parquet").option("compression", "zstd").option(
        "path", path).bucketBy(n, *keys).saveAsTable(f"spark_catalog.default.{name}")
    try:
        return spark.table(f"spark_catalog.default.{name}")
    finally:
        spark.sql(f"DROP TABLE spark_catalog.default.{name}")


def written(df: DataFrame, path: str) -> int:
    """Write ``df`` to the new folder ``path``; return its number of rows, counted on the way."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n_rows")).write.mode("errorifexists").option(
        "compression", "zstd").parquet(path)
    return seen.get["n_rows"]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the ``batch_id=N`` folders in ``folder`` whose write finished."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name, _, batch = status.getPath().getName().partition("=")
        if name == "batch_id" and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(batch))
    return sorted(found)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder this job wrote to its final name."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this job created itself in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
