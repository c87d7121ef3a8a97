"""Running values along a sequence per key, without one task per hot key.

Replaying a change feed needs, for every change, the last value assigned to its
key before it (the "old row image") or, for lateness, the earliest arrival among
the key's later changes. A window partitioned by the key alone would send all
changes of a busy key to one task. Here each key's sequence is cut into chunks
of at most ``width`` consecutive sequence numbers:

1. a window over (key, chunk) gives the running value inside the chunk;
2. one summary row per (key, chunk) carries the chunk's overall value;
3. a window over the summaries of each key (at most range/width rows per key)
   gives the value carried in from the other chunks;
4. the two are combined.

A chunk holds at most ``width`` rows because sequence numbers are unique, so no
task handles more than ``width`` rows of one key in step 1 or more than
``range / width`` summaries in step 3, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 16


def chunk_of(order_col: str, width: int) -> Column:
    """Chunk of ``width`` consecutive sequence numbers that a row lies in."""
    return F.floor(F.col(order_col).cast("decimal(38,0)") / F.lit(width)).cast("long")


def last_assigned(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """For every row and every ``name -> value`` pair, add ``{name}_before``
    (the last non-NULL value among the key's rows with a smaller ``order_col``)
    and ``{name}_through`` (the same, including the row itself).

    A value that can be "assigned NULL" should be wrapped in a struct so that
    the assignment itself is non-NULL. ``order_col`` must be unique per key.
    """
    keys = list(keys)
    part = keys + ["_chunk"]
    base = df.withColumn("_chunk", chunk_of(order_col, width))
    for name, value in values.items():
        base = base.withColumn(f"_v_{name}", value)

    w_local = Window.partitionBy(*part).orderBy(order_col)
    before = w_local.rowsBetween(Window.unboundedPreceding, -1)
    through = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base
    for name in values:
        v = F.col(f"_v_{name}")
        local = local.withColumn(f"_lb_{name}", F.last(v, ignorenulls=True).over(before))
        local = local.withColumn(f"_lt_{name}", F.last(v, ignorenulls=True).over(through))

    summary = base.groupBy(*part).agg(
        *[
            F.max_by(F.col(f"_v_{name}"),
                     F.when(F.col(f"_v_{name}").isNotNull(), F.col(order_col))
                     ).alias(f"_s_{name}")
            for name in values
        ]
    )
    w_chunks = (
        Window.partitionBy(*keys).orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = summary.select(
        *part,
        *[F.last(f"_s_{name}", ignorenulls=True).over(w_chunks).alias(f"_c_{name}")
          for name in values],
    )
    out = local.join(carry, part, "left")
    for name in values:
        c = F.col(f"_c_{name}")
        out = out.withColumn(f"{name}_before", F.coalesce(F.col(f"_lb_{name}"), c))
        out = out.withColumn(f"{name}_through", F.coalesce(F.col(f"_lt_{name}"), c))
    drop = ["_chunk"] + [
        f"_{p}_{name}" for name in values for p in ("v", "lb", "lt", "c")
    ]
    return out.drop(*drop)


def min_after(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Mapping[str, Column],
    width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """For every row and ``name -> value``, add ``{name}_after``: the smallest
    value among the key's rows with a greater ``order_col`` (NULL if none)."""
    keys = list(keys)
    part = keys + ["_chunk"]
    base = df.withColumn("_chunk", chunk_of(order_col, width))
    for name, value in values.items():
        base = base.withColumn(f"_v_{name}", value)
    after = (
        Window.partitionBy(*part).orderBy(order_col)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    local = base
    for name in values:
        local = local.withColumn(f"_la_{name}", F.min(f"_v_{name}").over(after))
    summary = base.groupBy(*part).agg(
        *[F.min(f"_v_{name}").alias(f"_s_{name}") for name in values]
    )
    w_chunks = (
        Window.partitionBy(*keys).orderBy("_chunk")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    carry = summary.select(
        *part, *[F.min(f"_s_{name}").over(w_chunks).alias(f"_c_{name}") for name in values]
    )
    out = local.join(carry, part, "left")
    for name in values:
        out = out.withColumn(
            f"{name}_after", F.least(F.col(f"_la_{name}"), F.col(f"_c_{name}"))
        )
    drop = ["_chunk"] + [f"_{p}_{name}" for name in values for p in ("v", "la", "c")]
    return out.drop(*drop)
