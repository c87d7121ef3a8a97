"""Join helpers that keep skew under control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``on`` where the left key may be NULL.

    NULL keys never match, yet a hash shuffle sends them all to one partition.
    Here a row without a key travels by a hash of its values instead, and the
    join condition keeps it from matching. ``left`` is read once.
    """
    spread = F.coalesce(F.col(on), F.xxhash64(*left.columns).cast(left.schema[on].dataType))
    keyed = left.withColumn("_spread", spread)
    other = right.withColumnRenamed(on, "_right_key")
    matches = (F.col("_spread") == F.col("_right_key")) & F.col(on).isNotNull()
    return keyed.join(other, matches, "left").drop("_spread", "_right_key")
