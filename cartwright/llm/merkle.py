"""Merkle manifest of a dataset: one root hash over all rows, and for every row
the proof that ties it to that root.

Rows are leaves, ordered by id inside their group (a source, say). A task hashes
a chunk of leaves up to one root. The chunks then swap roots in rounds, as in a
butterfly: in each round the chunks under one future parent exchange what they
have, and each of them hashes the parent itself. So every chunk collects the
upper part of its proofs on the way up, and nothing is sent back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.ids import consecutive_ids, text_bucket
from cartwright.llm.common import cut_lineage, shuffle_partitions

#: Nodes hashed into one parent.
FANOUT = 16
#: Levels hashed inside one task: a chunk holds FANOUT ** CHUNK_LEVELS leaves.
CHUNK_LEVELS = 3

_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in lower-case hex. Each value enters as its UTF-8
    length, a colon and its text; a null enters as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Root hash that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], total: int, fanout: int, height: int) -> list[list[str]]:
    """Nodes of a chunk, level by level up to its root, in a tree of ``total``
    leaves."""
    levels = [leaves]
    while total > 1 and len(levels) <= height:
        last, total = levels[-1], -(-total // fanout)
        levels.append([_sha("".join(last[i:i + fanout])) for i in range(0, len(last), fanout)])
    return levels


def _chunk_roots(chunks: DataFrame, fanout: int, height: int) -> DataFrame:
    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        top = _levels(rows["leaf"].to_pylist(), rows["leaves"][0].as_py(), fanout, height)[-1]
        return rows.select(["tree", "chunk", "leaves"]).slice(0, 1).append_column(
            "digest", pa.array(top))

    return chunks.select("tree", "chunk", "leaves", "rank", "leaf").groupBy(
        "tree", "chunk").applyInArrow(root, "tree long, chunk long, leaves long, digest string")


def _swap_roots(state: DataFrame, fanout: int) -> DataFrame:
    """One round: chunks whose nodes get the same parent swap node hashes.

    ``node`` of the ``nodes`` left in ``forest`` stands over ``size`` chunks,
    which all know its hash; ``pos`` is a chunk's place among them. Chunks at
    the same place under each sibling meet. A smaller sibling sends its hash
    once for every place of the largest, so each chunk takes part in meetings
    of at most ``fanout`` hashes, however unequal the siblings are.
    """
    family = F.floor(F.col("node") / fanout)
    widths = state.where("pos = 0").groupBy("forest", family.alias("family")).agg(
        F.max("size").alias("width"))
    sent = state.withColumn("family", family).join(widths, ["forest", "family"]).withColumn(
        "slot", F.explode(F.sequence("pos", F.col("width") - 1, "size")))
    met = sent.groupBy("forest", "family", "slot").agg(
        F.sort_array(F.collect_list(F.struct("node", "digest", "size"))).alias("nodes_met"),
        F.collect_list(F.when(F.col("slot") == F.col("pos"), F.struct(*state.columns))).alias("own"))
    mine = met.select("family", "nodes_met", F.explode("own").alias("own")).select(
        "family", "nodes_met", "own.*").withColumnRenamed("node", "old_node")

    def hashes(keep) -> Column:
        return F.array_join(F.transform(F.filter("nodes_met", keep), lambda n: n["digest"]), "")

    def chunks(keep) -> Column:
        return F.aggregate(F.filter("nodes_met", keep), F.lit(0).cast("long"),
                           lambda total, n: total + n["size"])

    node, grows = F.col("old_node"), F.col("nodes") > 1
    level = F.struct(hashes(lambda n: n["node"] < node).alias("before"),
                     hashes(lambda n: n["node"] > node).alias("after"))
    return mine.select(
        "tree", "chunk", "forest", F.col("family").alias("node"),
        F.ceil(F.col("nodes") / fanout).alias("nodes"),
        (F.col("pos") + chunks(lambda n: n["node"] < node)).alias("pos"),
        chunks(lambda n: F.lit(True)).alias("size"),
        F.when(grows, F.sha2(hashes(lambda n: F.lit(True)), 256)).otherwise(
            F.col("digest")).alias("digest"),
        F.when(grows, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"),
        "subroot")


def _climb(state: DataFrame, nodes: int, fanout: int) -> DataFrame:
    """Rounds until one node is left of at most ``nodes`` in every forest."""
    while nodes > 1:
        state, nodes = cut_lineage(_swap_roots(state, fanout)), -(-nodes // fanout)
    return state


def _add_proofs(chunks: DataFrame, tops: DataFrame, kept: str, fanout: int,
                height: int) -> DataFrame:
    """Every leaf with its whole proof: the levels inside its chunk, then the
    path that the chunk collected."""
    def prove(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        levels = _levels(rows["leaf"].to_pylist(), rows["leaves"][0].as_py(), fanout, height)[:-1]
        path = top["path"][0].as_py()
        before, after = [], []
        for at in range(rows.num_rows):
            for nodes in levels:
                first = at - at % fanout
                before.append("".join(nodes[first:at]))
                after.append("".join(nodes[at + 1:first + fanout]))
                at //= fanout
            before += [level["before"] for level in path]
            after += [level["after"] for level in path]
        steps = len(levels) + len(path)
        proof = pa.ListArray.from_arrays(
            pa.array([steps * i for i in range(rows.num_rows + 1)], pa.int32()),
            pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                       ["before", "after"]))
        same = lambda name: pa.array([top[name][0].as_py()] * rows.num_rows, pa.string())
        return pa.table({"kept": rows["kept"], "leaf": rows["leaf"], "subroot": same("subroot"),
                         "root": same("digest"), "proof": proof})

    return chunks.groupBy("tree", "chunk").cogroup(tops.groupBy("tree", "chunk")).applyInArrow(
        prove, f"kept {kept}, leaf string, subroot string, root string, proof {_PROOF}")


def dataset_manifest(rows: DataFrame, columns: Sequence[str], id_col: str = "doc_id",
                     group_col: str = "source", keep: Sequence[str] = (),
                     fanout: int = FANOUT, chunk_levels: int = CHUNK_LEVELS) -> DataFrame:
    """One row per row of ``rows``: ``id_col`` and the columns ``keep``, then
    ``leaf`` (the digest of ``columns``), ``subroot`` (of its group), ``root``
    (of all groups) and ``proof`` (the siblings before and after it on every
    level, for :func:`fold_proof`).

    Leaves ascend by id inside their group, groups by name; nulls come first,
    and rows with equal ids are ordered by digest. Every ``fanout`` nodes in a
    row get one parent, until one node is left; a lone leaf is its own root.
    Repeated rows are leaves of their own. An empty table gives an empty
    result. Other columns of ``rows`` play no part, whatever their names.
    """
    kept = list(dict.fromkeys([id_col, *keep]))
    group = F.coalesce(F.concat(F.lit(":"), F.col(group_col).cast("string")), F.lit(""))
    hashed = cut_lineage(rows.select(
        F.struct(*kept).alias("kept"), group.alias("grp"), F.col(id_col).alias("id"),
        row_digest(*map(F.col, columns)).alias("leaf")))
    order = ["grp", "id", "leaf"]
    placed = cut_lineage(
        hashed.repartitionByRange(shuffle_partitions(rows.sparkSession), *order)
        .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))

    # One row for each group and partition gives the rank of all leaves in it.
    part = F.shiftright("place", 33).alias("part")
    runs = cut_lineage(placed.groupBy("grp", part).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("found")))
    sizes = runs.groupBy("grp").agg(F.sum("found").alias("leaves"))
    trees = cut_lineage(consecutive_ids(sizes, [F.col("grp")], text_bucket(sizes, "grp"), "tree", 0))
    before = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.withColumn("start", F.coalesce(F.sum("found").over(before), F.lit(0))).join(
        trees, "grp").drop("found")
    rank, chunk_rows = F.col("start") + F.col("place") - F.col("first"), fanout ** chunk_levels
    chunks = placed.withColumn("part", part).join(starts, ["grp", "part"]).select(
        "tree", F.floor(rank / chunk_rows).alias("chunk"), "leaves", rank.alias("rank"), "leaf", "kept")

    largest, groups = trees.agg(F.coalesce(F.max("leaves"), F.lit(0)), F.count(F.lit(1))).first()
    state = cut_lineage(_chunk_roots(chunks, fanout, chunk_levels).select(
        "tree", "chunk", F.col("tree").alias("forest"), F.col("chunk").alias("node"),
        F.ceil(F.col("leaves") / chunk_rows).alias("nodes"), F.lit(0).cast("long").alias("pos"),
        F.lit(1).cast("long").alias("size"), "digest", F.array().cast(_PROOF).alias("path"),
        F.lit(None).cast("string").alias("subroot")))
    state = _climb(state, -(-largest // chunk_rows), fanout)
    state = state.withColumns({
        "subroot": F.col("digest"), "forest": F.lit(0).cast("long"), "node": F.col("tree"),
        "nodes": F.lit(groups).cast("long")})
    tops = _climb(state, groups, fanout).select("tree", "chunk", "digest", "subroot", "path")
    return _add_proofs(chunks, tops, placed.schema["kept"].dataType.simpleString(), fanout,
                       chunk_levels).select("kept.*", "leaf", "subroot", "root", "proof")
