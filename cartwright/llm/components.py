"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import cut_lineage


def _to_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` to the smallest of ``u`` and
    its neighbours: all larger neighbours, or ``u`` and its smaller ones."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select(
        "u", F.least("u", "least").alias("least"))
    linked = pairs.join(least, "u")
    if only_larger:
        out = linked.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v")))
    return out.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id named in ``links(a, b)``, where
    ``component_id`` is the smallest id reachable from it.

    Each round links every id to the smallest id in its neighbourhood, first
    over all neighbours, then over the smaller ones; the longest path shrinks
    by a constant factor. Rounds stop when no link changes. Links are written
    to the checkpoint folder after each round; only their count and checksum
    reach the driver. Ids without a link, self links and nulls give no row.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct())
    mark = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == mark:
            break
        mark = tuple(state)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = cut_lineage(_to_smallest(_to_smallest(both, True), False))
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        roots.select("id", F.col("id").alias("component_id")))
