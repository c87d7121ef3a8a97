"""Consecutive, gap-free ids at any scale.

A global ``row_number()`` runs in a single task and ``monotonically_increasing_id``
leaves gaps. Instead rows are put into buckets by an order-preserving function of
their (unique) sort key, numbered inside each bucket, and shifted by the running
total of the bucket sizes. Only the small table of bucket counts is ordered as a
whole; every bucket holds a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default number of distinct key values per numeric bucket.
DEFAULT_BUCKET_WIDTH = 1 << 16


def numeric_bucket(key: Column, width: int = DEFAULT_BUCKET_WIDTH,
                   descending: bool = False) -> Column:
    """Bucket of an integral key: ``floor(key / width)``, negated for a
    descending order so that buckets always ascend with the id order. A bucket
    of a unique key holds at most ``width`` rows."""
    b = F.floor(key.cast("decimal(38,0)") / F.lit(width))
    return (-b if descending else b).cast("long")


def text_bucket(df: DataFrame, column: str, buckets: int = 256,
                descending: bool = False) -> Column:
    """Bucket of a text key: how many of about ``buckets`` bounds it reaches.

    The bounds are spread evenly over keys drawn from ``df``, one for each of a
    fixed number of hash values, so buckets stay balanced whatever the keys
    have in common."""
    drawn = (df.where(F.col(column).isNotNull())
             .groupBy(F.pmod(F.xxhash64(column), F.lit(16 * buckets)).alias("_hash"))
             .agg(F.min_by(column, F.xxhash64(F.lit(1), column)).alias("_key")).collect())
    keys = sorted(r["_key"] for r in drawn)
    bounds = keys[:: -(-len(keys) // buckets) or 1]
    if not bounds:
        return F.lit(0)
    reached = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(column)))
    return -reached if descending else reached


def consecutive_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    bucket: Column,
    id_col: str = "id",
    start: int | Column = 1,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order_by``.

    ``order_by`` must be a total order over the rows (a unique key) and
    ``bucket`` must never decrease along it. Ids do not depend on how the
    input is split into partitions.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the only globally ordered step, over a table whose
    # size is the number of buckets, not the number of rows.
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = b.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    )
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(id_col, (first + F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_offset", "_rn")
    )
