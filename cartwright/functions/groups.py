"""Groups of ids that links connect, however long the way between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.session import new_work_dir


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there. A checkpoint
    would carry what Spark knows about the columns into the next turn, which
    makes planning slower with every join."""
    path = new_work_dir(df.sparkSession, "connected_ids")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_ids(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links(a, b)``; connected ids share a root.

    In each turn every id moves into whichever of itself and its neighbours comes
    first in an order drawn for that turn, and links follow their ends. About half
    of the ids are left each time, also along a chain, so the number of turns grows
    with the logarithm of the longest one. Links of an id to itself or to NULL are
    ignored.
    """
    moves: list[DataFrame] = []
    links = _kept(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        def drawn(name: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(moves)), name).alias("turn"), F.col(name).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        moves.append(_kept(first.select(
            F.col("a").alias("id"), F.least("first", drawn("a"))["id"].alias("root"))))
        ends = [moves[-1].select(F.col("id").alias(end), F.col("root").alias(f"new_{end}"))
                for end in ("a", "b")]
        links = _kept(links.join(ends[0], "a").join(ends[1], "b").where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("id").alias("root"), F.col("root").alias("last"))
        found = moves.pop().join(later, "root", "left").select(
            "id", F.coalesce("last", "root").alias("root"))
    return found
