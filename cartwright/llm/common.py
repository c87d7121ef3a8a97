"""Shared steps of the corpus operators: reading tables, numbering rows and
cutting lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from
    there, so later steps neither recompute it nor depend on the executors
    that made it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def sample_rows(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``: those with the smallest hash ``key``.

    A first count tells below which hash about that many lie, so that no task
    sends on more than its share.
    """
    found, turn = df.count(), "_turn"
    keyed = df.withColumn(turn, key)
    if found > 2 * rows:
        keyed = keyed.where(F.col(turn) < int(-(2**63) + 1.5 * rows / found * 2**64))
    return keyed.orderBy(turn).limit(rows).drop(turn)


def number_rows(df: DataFrame, name: str, within: Sequence[str], bin_: Column,
                order: Sequence[Column]) -> DataFrame:
    """Add ``name`` = 0, 1, ... without gaps inside each group ``within``.

    Rows are numbered inside the bins of a group and shifted by the sizes of
    the bins before, so a group that holds most rows is spread over as many
    tasks as it has bins. Numbers follow ``bin_``, then ``order``. The columns
    of ``within`` must not hold nulls.
    """
    keys = [*within, "_row_bin"]
    binned = df.withColumn("_row_bin", bin_)
    before = Window.partitionBy(*within).orderBy("_row_bin").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bin_rows")).select(
        *keys, F.coalesce(F.sum("_bin_rows").over(before), F.lit(0)).alias("_bin_start"))
    ranked = binned.withColumn(
        "_bin_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (ranked.join(offsets, keys)
            .withColumn(name, F.col("_bin_start") + F.col("_bin_rank") - 1)
            .drop("_row_bin", "_bin_start", "_bin_rank"))
