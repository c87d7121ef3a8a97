"""Mixing of sources and cutting into shards."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwright.llm.mixing import in_mixed_order, mix, schedule, whole_weights
from cartwright.llm.sharding import assign_shards, cut_points, shard_table, smallest_capacity


def test_schedule_stays_within_one_block_of_every_weight():
    weights = {"a": 5000, "b": 3000, "c": 1999, "d": 1}
    total, done = sum(weights.values()), Counter()
    blocks = {s: 3 * w for s, w in weights.items()}
    for now, (source, block, time) in enumerate(schedule(whole_weights(weights), blocks), 1):
        assert (block, time) == (done[source], now - 1)
        done[source] += 1
        assert all(abs(done[s] - now * w / total) < 1 for s, w in weights.items())
    assert done == blocks
    with pytest.raises(ValueError):
        whole_weights({"a": 0.0})


def test_schedule_passes_over_times_of_ended_sources():
    order = list(schedule({"rare": 1, "ended": 10**9}, {"rare": 3, "ended": 2}))
    assert Counter(s for s, *_ in order) == {"rare": 3, "ended": 2}
    assert all(block * (10**9 + 1) <= time < (block + 1) * (10**9 + 1)
               for source, block, time in order if source == "rare")


def test_long_mixtures_keep_to_unlike_weights(spark):
    weights = {"hot": 700.0, "rare": 0.4} | {f"s{i}": 3.3 + 1.37 * i for i in range(18)}
    total = sum(weights.values())
    rows = [(s, i) for s, w in weights.items() for i in range(int(w / total * 8000) + 1)]
    docs = spark.createDataFrame(
        [(n, s) for n, (s, _) in enumerate(rows)], "doc_id long, source string")
    order = sorted((r["mix_time"], r["source"]) for r in mix(docs, weights, block_docs=1).collect())
    assert len(order) == len(rows)
    done = Counter()
    for now, source in order[:8000]:
        done[source] += 1
        assert all(abs(done[s] - (now + 1) * w / total) < 1 for s, w in weights.items())


def test_mix_keeps_all_documents_in_weighted_order(spark):
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None, 5) for i in range(600)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, source string, mix_rank int")
    weights = {"big": 2.0, "small": 1.0, "": 1.0}
    mixed = mix(docs.drop("mix_rank"), weights, block_docs=5).collect()
    assert len(mixed) == 602
    blocks = sorted({(r["mix_time"], r["source"] or "") for r in mixed})
    assert len({t for t, _ in blocks}) == len(blocks)
    done = Counter()
    for now, source in blocks[:60]:
        done[source] += 1
        assert all(abs(done[s] - (now + 1) * w / 4) < 1 for s, w in weights.items())
    ordered = in_mixed_order(docs.drop("mix_rank"), weights, 3)
    assert ordered.count() == 602 and ordered.columns == ["doc_id", "source"]
    assert mix(docs.drop("mix_rank").limit(0), {}).count() == 0
    with pytest.raises(Exception, match="no weight for source"):
        mix(docs.drop("mix_rank"), {"big": 1.0}).collect()


def _smallest(sizes, shards):
    """Smallest largest part over all ways to cut ``sizes``."""
    best = [[float("inf")] * (len(sizes) + 1) for _ in range(shards + 1)]
    best[0][0] = 0
    for k in range(1, shards + 1):
        for end in range(len(sizes) + 1):
            best[k][end] = min(max(best[k - 1][at], sum(sizes[at:end])) for at in range(end + 1))
    return best[shards][-1]


def test_cuts_reach_the_smallest_capacity():
    rng = np.random.default_rng(1)
    for count, shards in ((0, 3), (1, 3), (9, 4), (20, 5), (20, 1)):
        for _ in range(8):
            sizes = rng.integers(1, 60, count)
            capacity = smallest_capacity(sizes, shards)
            assert capacity == _smallest(sizes.tolist(), shards)
            cuts = [0, *cut_points(sizes, shards), count]
            parts = [sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])]
            assert sum(parts) == sizes.sum() and max(parts) <= capacity


def test_shards_keep_equal_texts_together_without_gaps(spark):
    texts = [f"text {i} " * (i % 9 + 1) for i in range(900)] + ["hot"] * 300 + [None, "", "é" * 50_000]
    docs = spark.createDataFrame(
        [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "x", 1)],
        "doc_id long, text string, shard int")
    rows = shard_table(docs, 4).collect()
    assert len(rows) == len(texts) + 2
    by_text, slots = {}, {}
    for r in rows:
        text = "x" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 1 and r["law"] == "bytes"
        by_text.setdefault(text, set()).add(r["shard"])
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_table(docs.limit(0), 4).count() == 0


def test_shards_follow_a_given_order(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("same size").alias("text"))
    rows = assign_shards(docs, 4, atom=F.floor(F.col("doc_id") / 5), order=[F.col("doc_id")]).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))] == list(range(500))
    assert Counter(r["shard"] for r in rows) == {0: 125, 1: 125, 2: 125, 3: 125}
