"""Shards of near-equal size that never split equal texts.

The corpus is an ordered list of atoms, cut into contiguous shards whose
largest one is as small as possible. An atom is all documents whose text hash
falls in one of a fixed number of ranges, or, when the corpus already has an
order, a run of consecutive rows. The list of atom sizes therefore has a fixed
length at any corpus size, and its search runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import number_rows

#: Atoms in the ordered list: at most this many sizes reach the driver.
ATOMS = 1 << 17
#: Bins that spread the numbering of one shard over tasks.
SLOT_BINS = 512


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Smallest capacity at which a greedy pass puts ``sizes``, in order, into
    ``shards`` contiguous shards."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + middle, "right")) - 1
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """First atom of shards 1, 2, ...: no shard exceeds the smallest capacity,
    and within that each takes an even share of what is left."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity, total = smallest_capacity(sizes, shards), int(ends[-1])
    earliest = [len(sizes)]  # earliest[k]: where k shards can still take the rest
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, "left")))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        latest = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        goal = ends[at] + (total - int(ends[at])) / left
        near = int(np.searchsorted(ends, goal))
        if near > at and abs(ends[near - 1] - goal) <= abs(ends[min(near, len(sizes))] - goal):
            near -= 1
        at = min(max(near, earliest[left - 1], at), latest)
        cuts.append(at)
    return cuts


def text_bytes(text_col: str = "text") -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")


def assign_shards(docs: DataFrame, shards: int, text_col: str = "text",
                  id_col: str = "doc_id", atom: Column | None = None,
                  order: Sequence[Column] = ()) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus one), ``shard``
    (0 to ``shards - 1``) and ``slot`` (from 0 without gaps in each shard).

    By default the atom of a document is the hash range of its text, which
    keeps equal texts together; null and empty texts count as equal. A corpus
    with an order of its own passes ``atom``, a long that grows along it and
    takes about :data:`ATOMS` values at most, and the ``order`` of the rows in
    an atom; slots then follow the corpus order. One atom larger than an even
    share fills a shard of its own. With fewer atoms than shards some shards
    stay empty, and an empty table gives an empty result. Columns of ``docs``
    named ``size``, ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    by_text = atom is None
    sized = docs.drop("size", "shard", "slot").withColumns({
        "size": text_bytes(text_col) + 1,
        "_atom": F.pmod(F.xxhash64(text), F.lit(ATOMS)) if by_text else atom})
    atoms = sized.groupBy("_atom").agg(F.sum("size").alias("size")).toPandas().sort_values("_atom")
    cuts = cut_points(atoms["size"].to_numpy(np.int64), shards)
    names = atoms["_atom"].to_numpy(np.int64)
    firsts = [int(names[c]) for c in cuts if c < len(names)]
    shard = sum(((F.col("_atom") >= F.lit(f)).cast("int") for f in firsts), F.lit(0))
    spread = F.pmod(F.xxhash64(id_col), F.lit(SLOT_BINS)) if by_text else F.col("_atom")
    return number_rows(sized.withColumn("shard", shard), "slot", ["shard"], spread,
                       list(order) or [F.col(id_col), F.col("size")]).select(
        *sized.drop("size", "_atom").columns, "size", "shard", "slot")


def shard_table(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot,
    grown_shard``. Shards are balanced by bytes, so ``grown_shard``, which
    tells where a row goes when a key-based layout grows, is null."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    placed = assign_shards(rows.withColumn("text_crc32", F.crc32(text.cast("binary"))), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
