"""One training order over several sources, true to target weights at every point.

Each source is cut into blocks of documents. A source with weight ``w`` may
start its block ``j`` at time ``floor(j / w)`` and must have finished it by
``ceil((j + 1) / w)``; at each time the open block with the earliest deadline
goes next. With weights that add up to one every deadline is met, so a source
is never a full block ahead of or behind its weight.

Times follow from the exact weights, so no rounding adds up over a long order.
One task schedules all blocks, as each choice rests on those before it; it
holds one block of each source at a time. Each document finds its time from
its rank in its source.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import cut_lineage, number_rows

BLOCK_DOCS = 16
#: Bins that spread the numbering of one source over tasks.
RANK_BINS = 512
#: Scheduled blocks that leave the task at once.
BATCH_BLOCKS = 1 << 16


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """The weights as whole numbers in exactly the same proportions."""
    if weights and not min(weights.values()) > 0:
        raise ValueError("every source needs a weight above zero")
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * unit) for s, w in exact.items()}


def schedule(weights: Mapping[str, int],
             blocks: Mapping[str, int]) -> Iterator[tuple[str, int, int]]:
    """``(source, block, time)`` in the order of time, where source ``s`` has
    ``blocks[s]`` blocks. Times that no block needs are passed over."""
    total = sum(weights.values())
    waiting = [(0, -(-total // weights[s]), s, 0) for s, n in blocks.items() if n]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    now = 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        yield source, block, now
        now, following, weight = now + 1, block + 1, weights[source]
        if following < blocks[source]:
            heapq.heappush(waiting, (following * total // weight,
                                     -(-(following + 1) * total // weight), source, following))


def tempered_weights(docs: DataFrame, source_col: str = "source",
                     exponent: float = 0.5) -> dict[str, float]:
    """Weights in proportion to each source's number of documents to the power
    ``exponent``: below one, small sources weigh more than their size."""
    counts = docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    return {r["source"]: r["count"] ** exponent for r in counts.count().collect()}


def mix(docs: DataFrame, weights: Mapping[str, float], source_col: str = "source",
        id_col: str = "doc_id", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with ``mix_time`` (the time of its block, the same for all
    documents of a block) and ``mix_rank`` (its place in the block).

    Every document is kept. When a source runs out, the others go on in their
    proportions and some times stay empty. Documents enter their source's
    blocks in the order of a hash of their id. A null source is the source
    named ``''``. A source missing from ``weights`` raises an error; an empty table gives an empty result. Columns of
    ``docs`` named ``mix_time`` or ``mix_rank`` are replaced.
    """
    docs, whole = docs.drop("mix_time", "mix_rank"), whole_weights(weights)

    def plan(counts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = {s: n for part in counts for s, n in zip(part["_source"], part["_blocks"].tolist())}
        for source in blocks:
            if source not in whole:
                raise ValueError(f"no weight for source {source}")
        order = schedule(whole, blocks)
        while rows := list(islice(order, BATCH_BLOCKS)):
            yield pd.DataFrame(rows, columns=["_source", "_block", "mix_time"])

    named = docs.withColumn("_source", F.coalesce(F.col(source_col).cast("string"), F.lit("")))
    times = cut_lineage(  # scheduled once, however often the mixture is read
        named.groupBy("_source").agg(F.ceil(F.count(F.lit(1)) / block_docs).alias("_blocks"))
        .repartition(1).mapInPandas(plan, "_source string, _block long, mix_time long"))
    ranked = number_rows(
        named, "_rank", ["_source"], F.pmod(F.xxhash64(id_col), F.lit(RANK_BINS)),
        [F.xxhash64(F.lit(1), F.col(id_col)), F.col(id_col)])
    return (ranked.withColumn("_block", F.floor(F.col("_rank") / block_docs))
            .join(times, ["_source", "_block"])
            .withColumn("mix_rank", F.pmod("_rank", F.lit(block_docs)).cast("int"))
            .select(*docs.columns, "mix_time", "mix_rank"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float], partitions: int,
                   source_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` in mixed order: written out, file after file and
    row after row follow the schedule.

    Rows keep all their columns, whatever the names; nulls, repeated rows and
    empty tables are treated as in :func:`mix`.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       F.col(id_col).alias("id"))
    mixed = mix(rows, weights, "source", "id")
    last = mixed.agg(F.max("mix_time")).first()[0] or 0
    part = F.floor(F.col("mix_time") * partitions / (last + 1)).cast("int")
    return (mixed.withColumn("_part", part).repartitionById(partitions, "_part")
            .sortWithinPartitions("mix_time", "mix_rank").select("row.*"))


def mixed_table(docs: DataFrame) -> DataFrame:
    """Place of every document in the mixture: ``doc_id, source, mix_time,
    mix_rank, position``, where ``position`` runs from 0 without gaps."""
    rows = docs.select("doc_id", "source")
    mixed = mix(rows, tempered_weights(rows))
    return number_rows(mixed, "position", [], F.floor(F.col("mix_time") / 64),
                       [F.col("mix_time"), F.col("mix_rank")])
