"""Prefix trie of conversations: which openings they share, and what storing or
computing each shared opening once would save.

Conversations are sorted by their turns, so those with a common opening are
neighbours. The length that two neighbours share is an edge between them, and
taking the edges from the deepest up joins runs of conversations; every join is
a node where the trie branches. Each block of the sorted table is built in one
task. What lies on the path to its first or last conversation may go on in the
next block, so a block hands on those two paths alone, and these are joined by
the same steps, many blocks at a time, until one trie is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import cut_lineage, shuffle_partitions

#: Conversations in a block, on average.
BLOCK_CONVS = 1 << 15
#: Blocks whose open paths are joined in one task.
JOINED_BLOCKS = 64
#: Ids in one piece of the list of conversations that end at an open node.
PIECE_IDS = 1024

_NODE = pa.struct([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("node_key", pa.binary()), ("parent_key", pa.binary())])
_PATH = pa.struct([
    ("block", pa.int64()), ("side", pa.int64()), ("keys", pa.list_(pa.binary())),
    ("sizes", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
_ENDS = pa.struct([
    ("node_key", pa.binary()), ("block", pa.int64()), ("piece", pa.int64()), ("ids", pa.string())])
_SCHEMA = pa.schema([("node", _NODE), ("path", _PATH), ("ends", _ENDS)])
_DDL = """
    node struct<conv_id: long, depth: long, parent_conv_id: long, n_convs: long, n_children: long,
        n_leaves: long, saved_tokens: long, ends_sha256: string, node_key: binary,
        parent_key: binary>,
    path struct<block: long, side: long, keys: array<binary>, sizes: array<long>,
        counts: array<long>>,
    ends struct<node_key: binary, block: long, piece: long, ids: string>"""

_NO_ID = np.iinfo(np.int64).max
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_keys(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
              role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``keys`` (a 16-byte digest of role
    and text for every turn) and ``sizes`` (code points of every text).

    Turns are ordered by ``turn_col``, nulls first; equal ones by role and
    digest. A null role or text counts as empty, and a repeated row is a turn
    of its own. Rows without an id belong to no conversation and are left out.
    One row holds all keys of a conversation, about 40 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), key.alias("key"),
                    F.char_length(text).cast("long").alias("size"))
    return turns.where(F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("_turns")).select(
        "conv_id", F.col("_turns.key").alias("keys"), F.col("_turns.size").alias("sizes"))


def shared_turns(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of leading turns that each path shares with the next one."""
    shared = np.zeros(max(len(lengths) - 1, 0), np.int64)
    alike, depth = np.arange(len(shared)), 0
    while len(alike):
        alike = alike[np.minimum(lengths[alike], lengths[alike + 1]) > depth]
        alike = alike[(keys[starts[alike] + depth] == keys[starts[alike + 1] + depth]).all(axis=1)]
        depth += 1
        shared[alike] = depth
    return shared


class _Run:
    """Neighbouring paths ``first`` to ``last`` below their common node at ``depth``.

    ``below`` holds what open paths bring along for the nodes further up.
    """

    __slots__ = ("first", "last", "depth", "convs", "least", "children", "leaves", "saved",
                 "ends", "kids", "below")

    def __init__(self, at: int, depth: int, counts: np.ndarray | None, conv: int):
        self.first = self.last = at
        self.depth, self.below, self.kids, self.ends = depth, counts, [], []
        if counts is None:
            self.convs, self.least, self.children, self.leaves, self.saved = 1, conv, 0, 0, 0
            self.ends.append(conv)
        else:
            self.convs, self.least, self.children, self.leaves, self.saved = counts[depth].tolist()

    def join(self, right: _Run) -> None:
        self.last = right.last
        self.convs += right.convs
        self.least = min(self.least, right.least)
        self.children += right.children
        self.leaves += right.leaves
        self.saved += right.saved
        self.ends += right.ends
        self.kids += right.kids
        if self.below is not None:
            mine, other = self.below[:self.depth], right.below[:self.depth]
            self.below = mine + other
            self.below[:, 1] = np.minimum(mine[:, 1], other[:, 1])


class _Forest:
    """Trie over sorted paths, of which the outermost two stay open unless the
    paths are the ``whole`` table."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, block: int,
                 whole: bool, convs: list[int] | None = None,
                 counts: list[np.ndarray] | None = None):
        self.keys, self.sizes, self.lengths = keys, sizes, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.block, self.whole, self.lowest = block, whole, counts is None
        self.nodes: dict[str, list] = {field.name: [] for field in _NODE}
        self.pieces: list[dict] = []
        self.names: dict[int, list[bytes]] = {}
        self.open = [np.tile(np.array([0, _NO_ID, 0, 0, 0]), (lengths[at] + 1, 1)) for at in (0, -1)]
        runs = [_Run(at, depth, counts and counts[at], convs[at] if convs else _NO_ID)
                for at, depth in enumerate(lengths.tolist())]
        by_first, by_last = runs, list(runs)  # a run is found by either of its ends
        shared = shared_turns(keys, self.starts, lengths)
        for edge in np.argsort(-shared, kind="stable").tolist():
            left, right = by_last[edge], by_first[edge + 1]
            self._rise(left, int(shared[edge]))
            self._rise(right, int(shared[edge]))
            left.join(right)
            by_first[left.first] = by_last[left.last] = left
        self._rise(by_first[0], -1)

    def _name(self, at: int, depth: int) -> bytes:
        """Digest that names the node at ``depth`` on path ``at`` in all blocks."""
        if at not in self.names:
            chain = self.names[at] = [b""]
            start = self.starts[at]
            for key in self.keys[start:start + self.lengths[at]]:
                chain.append(hashlib.md5(chain[-1] + key.tobytes()).digest())
        return self.names[at][depth]

    def _rise(self, run: _Run, depth: int) -> None:
        """Finish the nodes of ``run`` deeper than ``depth``, the deepest first."""
        while run.depth > depth:
            if not self.whole and (run.first == 0 or run.last == len(self.lengths) - 1):
                self._leave_open(run)
            else:
                self._close(run)
            run.ends = []
            run.depth -= 1
            if run.below is not None and run.depth >= 0:
                convs, least, children, leaves, saved = run.below[run.depth].tolist()
                run.convs += convs
                run.least = min(run.least, least)
                run.children += children
                run.leaves += leaves
                run.saved += saved

    def _leave_open(self, run: _Run) -> None:
        side = 0 if run.first == 0 else 1
        self.open[side][run.depth] = run.convs, run.least, run.children, run.leaves, run.saved
        if run.kids or run.ends:
            name = self._name(run.first if side == 0 else run.last, run.depth)
            for kid in run.kids:
                self.nodes["parent_key"][kid] = name
            for at in range(0, len(run.ends), PIECE_IDS):
                self.pieces.append({"node_key": name, "block": self.block, "piece": at,
                                    "ids": ",".join(map(str, run.ends[at:at + PIECE_IDS]))})
        run.convs, run.least, run.children, run.leaves, run.saved, run.kids = 0, _NO_ID, 0, 0, 0, []

    def _close(self, run: _Run) -> None:
        if run.children == 0:
            run.leaves += 1
        if run.depth:
            run.saved += (run.convs - 1) * int(self.sizes[self.starts[run.first] + run.depth - 1])
        for kid in run.kids:
            self.nodes["parent_conv_id"][kid] = run.least
        ends = name = None
        if self.lowest:
            ends = hashlib.sha256(",".join(map(str, run.ends)).encode()).hexdigest()
        else:
            name = self._name(run.first, run.depth)
        run.kids = [len(self.nodes["depth"])]
        for field, value in zip(self.nodes, (
                run.least, run.depth, None, run.convs, run.children, run.leaves, run.saved, ends,
                name, None)):
            self.nodes[field].append(value)
        run.children = 1

    def tables(self) -> Iterator[pa.RecordBatch]:
        """Closed nodes, open paths and pieces of id lists, as rows of one schema."""
        arrays = [pa.array(values, field.type) for field, values in zip(_NODE, self.nodes.values())]
        yield _rows("node", pa.StructArray.from_arrays(arrays, fields=list(_NODE)))
        yield _rows("ends", pa.array(self.pieces, _ENDS))
        if not self.whole:
            paths = []
            for side, at in enumerate((0, len(self.lengths) - 1)):
                start, end = self.starts[at], self.starts[at] + self.lengths[at]
                paths.append({"block": self.block, "side": side,
                              "keys": [k.tobytes() for k in self.keys[start:end]],
                              "sizes": self.sizes[start:end].tolist(),
                              "counts": self.open[side].ravel().tolist()})
            yield _rows("path", pa.array(paths, _PATH))


def _rows(name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [values if field.name == name else pa.nulls(len(values), field.type) for field in _SCHEMA],
        schema=_SCHEMA)


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys (as two numbers each) and sizes of all turns, and turns per row."""
    keys = b"".join(rows["keys"].combine_chunks().flatten().to_pylist())
    return (np.frombuffer(keys, np.uint64).reshape(-1, 2),
            rows["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False),
            np.array([len(k) for k in rows["keys"].to_pylist()], np.int64))


def _block_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(found) if (found := list(batches)) else None
    if rows:
        yield from _Forest(*_flat(rows), TaskContext.get().partitionId(), False,
                           rows["conv_id"].to_pylist()).tables()


def _join_blocks(paths: DataFrame, blocks: int, whole: bool) -> DataFrame:
    """Join the open paths of every ``blocks`` blocks in a row."""
    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("side", "ascending")])
        counts = [np.array(c, np.int64).reshape(-1, 5) for c in rows["counts"].to_pylist()]
        block = rows["block"][0].as_py() // blocks
        return pa.Table.from_batches(_Forest(*_flat(rows), block, whole, counts=counts).tables())

    return paths.groupBy(F.floor(F.col("block") / blocks)).applyInArrow(joined, _DDL)


def _ends_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each open node's list of ids, read piece by piece."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["node_key"], r["ids"]) for batch in batches for r in batch.to_pylist())
        for key, group in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, ids in group:
                digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pydict({"node_key": [key], "ends": [digest.hexdigest()]})

    return pieces.repartition("node_key").sortWithinPartitions("node_key", "block", "piece") \
        .mapInArrow(digests, "node_key binary, ends string")


def prefix_trie(conversations: DataFrame, block_convs: int = BLOCK_CONVS,
                joined_blocks: int = JOINED_BLOCKS) -> DataFrame:
    """Nodes of the trie over ``conversations``, as :func:`turn_keys` gives them.

    A node at depth d stands for one distinct sequence of d first turns; its
    members are the conversations that start with it. Columns: ``conv_id`` (the
    smallest member), ``depth``, ``parent_conv_id`` (that of the parent; null
    at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes at or below it), ``saved_tokens`` (code points that members repeat at
    or below it) and ``ends_sha256`` (digest of the ascending, comma-joined ids
    of members that end there).

    Conversations without turns are members of the root alone. Equal
    conversations share all their nodes. An empty table has no nodes. The
    digest of a list of ids must read it in order, so one task streams the list
    of each node that spans blocks.
    """
    held = cut_lineage(conversations.select("conv_id", "keys", "sizes"))
    parts = max(shuffle_partitions(held.sparkSession), -(-held.count() // block_convs))
    order = ["keys", "conv_id"]
    found = cut_lineage(held.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .mapInArrow(_block_forest, _DDL))
    pieces = found.where("ends IS NOT NULL").select("ends.*")
    closed, upper = found.where("node IS NOT NULL").select("node.*"), None
    blocks = (found.agg(F.max("path.block")).first()[0] or 0) + 1
    while blocks:
        whole = blocks <= joined_blocks
        paths = found.where("path IS NOT NULL").select("path.*")
        found = cut_lineage(_join_blocks(paths, joined_blocks, whole))
        nodes = found.where("node IS NOT NULL").select("node.*")
        upper = nodes if upper is None else upper.unionByName(nodes)
        blocks = 0 if whole else -(-blocks // joined_blocks)

    upper = cut_lineage(upper.join(_ends_digests(pieces), "node_key", "left").withColumn(
        "ends_sha256", F.coalesce("ends", F.lit(_NO_ENDS))).select(*closed.columns))
    nodes = closed.unionByName(upper)
    parents = upper.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    done = nodes.where("parent_key IS NULL").withColumn("_parent", F.col("parent_conv_id"))
    return done.unionByName(
        nodes.where("parent_key IS NOT NULL").join(parents, "parent_key").select(*done.columns)
    ).withColumn("parent_conv_id", F.col("_parent")).drop("node_key", "parent_key", "_parent")
