"""Near-duplicate documents by SimHash, with chained segment budgets.

Two fingerprints within ``max_bits`` differing bits are linked. The 64 bits
are cut into ``max_bits + 2`` segments around a ring. At least two segments of
a linked pair are equal, so pairs meet on the values of two segments; a pair
met in several ways counts at its first two equal segments only. A met pair
must then have a chain: a starting segment from which every run of consecutive
segments stays within its proportional share of the allowed bits. Only pairs
with a chain get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import cut_lineage
from cartwright.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Stands for a null document id, which counts as the largest.
NO_ID = (1 << 63) - 1
#: Tasks over which the fingerprints of one group are spread.
SPREAD = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of lower-cased (A-Z), blank-separated words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, text_hash, bits)``: one row per document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle_words)
                    for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(bits, pa.int64())], names=["id", "text_hash", "bits"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, bits long")


def _segments(count: int) -> list[tuple[int, int]]:
    edges = [64 * i // count for i in range(count + 1)]
    return list(zip(edges, edges[1:]))


def _chain(differ: list[str], max_bits: int) -> str:
    """SQL: some start keeps every run of segments within its share, where
    ``differ`` counts the differing bits of each segment."""
    parts, starts = len(differ), []
    for start in range(parts):
        runs = []
        for length in range(1, parts):
            held = " + ".join(differ[(start + k) % parts] for k in range(length))
            runs.append(f"{parts} * ({held}) <= {length * max_bits}")
        starts.append("(" + " AND ".join(runs) + ")")
    return "(" + " OR ".join(starts) + ")"


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints ``prints(bits)`` at
    ``max_bits`` or fewer differing bits; each pair once."""
    segments = _segments(max_bits + 2)
    width = max(stop - start for start, stop in segments)
    part = [f"(shiftrightunsigned(bits, {start}) & {(1 << (stop - start)) - 1})"
            for start, stop in segments]
    blocks = [f"named_struct('pair', {1 << i | 1 << j}, 'value', "
              f"shiftleft({part[i]}, {width}) | {part[j]})"
              for i, j in combinations(range(len(segments)), 2)]
    keyed = prints.selectExpr("bits", f"inline(array({', '.join(blocks)}))")
    left = keyed.selectExpr("pair", "value", "bits AS a")
    right = keyed.selectExpr("pair", "value", "bits AS b")
    differ = [f"bit_count(shiftrightunsigned(a ^ b, {start}) & {(1 << (stop - start)) - 1})"
              for start, stop in segments]
    equal = " | ".join(f"if({d} = 0, {1 << i}, 0)" for i, d in enumerate(differ))
    first_two = (f"((({equal}) & -({equal})) | "
                 f"((({equal}) & (({equal}) - 1)) & -(({equal}) & (({equal}) - 1))))")
    met = (left.join(right, ["pair", "value"])
           .where("a < b").where(_chain(differ, max_bits))
           .where(f"bit_count(a ^ b) <= {max_bits}").where(f"pair = {first_two}"))
    return met.select("a", "b")


def _first(rows: DataFrame, key: str) -> DataFrame:
    """``(key, lead, lead_hash)`` of the document with the smallest id for each ``key``."""
    return rows.groupBy(key).agg(F.min("lead").alias("lead"),
                                 F.min_by("lead_hash", "lead").alias("lead_hash"))


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(bits, lead, lead_hash, root)``: each fingerprint of ``prints`` once, with
    the id and the text hash of its first document and the fingerprint that names
    its group. Null ids count as the largest."""
    distinct = cut_lineage(
        _first(prints.select("bits", F.coalesce("id", F.lit(NO_ID)).alias("lead"),
                             F.col("text_hash").alias("lead_hash")), "bits"))
    groups = connected_components(linked_fingerprints(distinct.select("bits"), max_bits))
    roots = groups.select(F.col("id").alias("bits"), F.col("component_id").alias("root"))
    return cut_lineage(distinct.join(roots, "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id reachable over links. Documents with
    equal fingerprints enter the search as one row, so copies never pair up.
    Null and blank texts have fingerprint zero and are linked like any other.
    An empty table gives an empty result; extra columns are ignored; repeated
    rows give repeated rows. A null id joins its group without naming it, so a
    group of null ids alone has a null ``component_id``.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    rooted = _rooted(prints, max_bits).withColumn("part", F.pmod("bits", F.lit(SPREAD)))
    # A group of many fingerprints meets its smallest id in several tasks.
    least = (rooted.groupBy("root").agg(F.min("lead").alias("least"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").selectExpr("root", "least", f"explode(sequence(0L, {SPREAD - 1}L)) AS part"))
    labelled = cut_lineage(
        rooted.join(least, ["root", "part"], "left")
        .select("bits", F.coalesce("least", "lead").alias("lead")))
    return prints.join(labelled, "bits").select(
        "id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.nullif("lead", F.lit(NO_ID)).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its
    columns. Of repeated rows one stays; null ids count as the largest."""
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    key = ["_lead", "_lead_hash"]
    kept = cut_lineage(_first(_rooted(prints, max_bits), "root").select(
        F.col("lead").alias("_lead"), F.col("lead_hash").alias("_lead_hash")))
    rows = docs.withColumns({"_lead": F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)),
                             "_lead_hash": F.xxhash64(F.col(text_col).cast("string"))})
    # Rows already lie together by this key after the join, so this moves none.
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select(*docs.columns)
