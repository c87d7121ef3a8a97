"""Near-duplicate vectors by exact cosine, compared tile by tile.

Vectors are turned so that the directions in which they differ most come first.
A tile accumulates products of the leading directions and bounds what the rest
can add by the norms of the rest; pairs that cannot reach the threshold are
left at once. Linked vectors lie close along the first direction, so only tiles
of the same or neighbouring strips are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import cut_lineage, sample_rows
from cartwright.llm.components import connected_components

THRESHOLD = 0.98
#: Vectors of one side of a tile, about.
TILE_ROWS = 1024
#: Vectors that the directions are fitted on, at most.
SAMPLE_ROWS = 4000
#: Directions added between two looks at the bound.
STEP = 8
#: Room for rounding in bounds; never used in the final comparison.
SLACK = 1e-6


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def directions(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns by falling variance of the unit vectors of ``sample``."""
    return np.linalg.eigh(np.cov(_unit(sample), rowvar=False, bias=True).reshape(
        sample.shape[1], -1))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of unit rows with a cosine of at least ``threshold``."""
    x, y = a @ axes, b @ axes
    rest_x = np.sqrt(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1])
    rest_y = np.sqrt(np.cumsum((y**2)[:, ::-1], axis=1)[:, ::-1])
    first = min(STEP, x.shape[1])
    products = x[:, :first] @ y[:, :first].T
    bound = products + (np.outer(rest_x[:, first], rest_y[:, first]) if first < x.shape[1] else 0)
    i, j = np.nonzero(bound >= threshold - SLACK)
    held = products[i, j]
    for at in range(first, x.shape[1], STEP):
        held = held + np.einsum("nd,nd->n", x[i, at:at + STEP], y[j, at:at + STEP])
        after = at + STEP
        if after < x.shape[1]:
            alive = held + rest_x[i, after] * rest_y[j, after] >= threshold - SLACK
            i, j, held = i[alive], j[alive], held[alive]
    exact = np.einsum("nd,nd->n", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _groups(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``count`` positions."""
    least = np.arange(count)
    while True:
        low = np.minimum(least[i], least[j])
        new = least.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new


def embedding_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id,
    embedding, label)``.

    Vectors are compared within their label. ``n_links`` counts the other
    vectors at a cosine of at least ``threshold``; ``component_id`` is the
    smallest id reachable over such links; ``kept`` marks the vector with that
    id. Null, zero or non-finite vectors, vectors with null components and
    vectors without a label link with nothing, and so do vectors of different
    lengths. Equal vectors are compared once and counted as often as they
    occur. An empty table gives an empty result; extra columns are ignored.
    """
    sound = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
             & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
                 F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", "embedding", "label", sound.alias("sound"))
    equal = cut_lineage(rows.where("sound").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    sample = sample_rows(equal.select("embedding", F.size("embedding").alias("d")),
                         F.xxhash64("embedding"), SAMPLE_ROWS).toPandas()
    axes = {int(d): directions(np.stack(list(part)).astype(np.float64))
            for d, part in sample.groupby("d")["embedding"]}
    # Unit vectors with this cosine are no further apart than this.
    strip = max((2 - 2 * threshold) ** 0.5, 0.01) + SLACK

    @F.pandas_udf("int")
    def strip_of(embedding: pd.Series) -> pd.Series:
        out = np.zeros(len(embedding), np.int32)
        for d, part in embedding.groupby(embedding.map(len)):
            if d in axes:
                first = _unit(np.stack(list(part)).astype(np.float64)) @ axes[d][:, 0]
                out[embedding.index.get_indexer(part.index)] = np.floor(first / strip)
        return pd.Series(out)

    area = ["label", "d", "strip"]
    placed = cut_lineage(equal.where("id IS NOT NULL").select(
        "label", F.size("embedding").alias("d"), strip_of("embedding").alias("strip"),
        "id", "copies", "embedding"))
    sizes = placed.groupBy(*area).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    above = sizes.select("label", "d", (F.col("strip") - 1).alias("strip"), F.col("tiles").alias("above"))
    below = sizes.select("label", "d", (F.col("strip") + 1).alias("strip"), F.col("tiles").alias("below"))
    layout = sizes.join(above, area, "left").join(below, area, "left").na.fill(0)
    own = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")

    def tiles(low, high, count, mine_first: bool):
        """Tiles in which a row meets each of ``count`` other parts."""
        def one(k):
            i, j = (F.col("own"), k) if mine_first else (k, F.col("own"))
            return F.struct(low.alias("low"), high.alias("high"), i.alias("i"), j.alias("j"),
                            F.lit(0 if mine_first else 1).alias("side"))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), one)).otherwise(
            F.array().cast("array<struct<low:int,high:int,i:int,j:int,side:int>>"))

    here = F.col("strip")
    met = F.concat(
        F.filter(tiles(here, here, F.col("tiles"), True), lambda t: t["i"] <= t["j"]),
        F.filter(tiles(here, here, F.col("tiles"), False), lambda t: t["i"] < t["j"]),
        tiles(here, here + 1, F.col("above"), True), tiles(here - 1, here, F.col("below"), False))
    dealt = placed.join(layout, area).withColumn("own", own).select(
        "label", "d", "id", "copies", "embedding", F.inline(met))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        unit = _unit(np.stack(list(tile["embedding"])).astype(np.float64))
        alone = tile["low"].iat[0] == tile["high"].iat[0] and tile["i"].iat[0] == tile["j"].iat[0]
        left = np.flatnonzero(tile["side"] == 0)
        right = left if alone else np.flatnonzero(tile["side"] == 1)
        turned = axes.get(unit.shape[1], np.eye(unit.shape[1]))
        i, j = linked_pairs(unit[left], unit[right], turned, threshold)
        i, j = left[i], right[j]
        if alone:
            i, j = i[i < j], j[i < j]
        copies, ids = tile["copies"].to_numpy(), tile["id"].to_numpy()
        links = (np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile)))
        least = _groups(len(tile), i, j)
        some = links > 0
        return pd.DataFrame({"a": ids[some], "b": ids[least[some]],
                             "links": links[some].astype(np.int64)})

    linked = cut_lineage(dealt.groupBy("label", "d", "low", "high", "i", "j").applyInPandas(
        compare, "a long, b long, links long"))
    groups = connected_components(linked.select("a", "b")).withColumnRenamed("component_id", "least")
    counts = linked.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = cut_lineage(equal.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("least", "id").alias("least")))
    joined = rows.where("sound").join(found, ["label", "embedding"]).select(
        "vec_id", F.col("links").alias("n_links"), F.col("least").alias("component_id"))
    alone = rows.where("NOT sound").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
