"""Corpus stages over small documents. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _tables(spark, folder) -> set[int]:
    """Writes documents, labels and a benchmark; returns the ids to be kept."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(150)]
    prose = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    items = [(i, prose(30)) for i in range(4)]
    good = [(i, " ".join(prose(12) for _ in range(10)), f"s{i % 3 or i % 2}") for i in range(300)]
    bad = [(1000 + i, "!!! $$$ 000 " * 40 + f"x{i} 0{i}", "s1") for i in range(150)]
    copies = [(2000 + i, good[i % 5][1], "s2") for i in range(40)]
    leaks = [(3000 + i, f"{prose(40)} {text} {prose(40)}", None) for i, text in items]
    rows = [*good, *bad, *copies, *leaks, good[7]]
    draw.shuffle(rows)
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, shard int"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 1000)) for i, *_ in good + bad], "doc_id long, quality int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r[0] for r in good}


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    kept = _tables(spark, tmp_path)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(kept)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == corpus_pipeline.SHARDS
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in slots]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_stages_take_documents_that_lie_in_no_file(spark, tmp_path):
    _tables(spark, tmp_path)
    docs = spark.createDataFrame(
        [(i, f"text {i}", None, 1) for i in range(50)] + [(None, None, None, None)],
        "doc_id long, text string, source string, shard int")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    for stage in (corpus_pipeline.mix_sources, corpus_pipeline.cut_shards):
        assert stage(spark, docs, str(tmp_path)).count() == 51


def test_shards_follow_the_mixture_however_its_files_are_split(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, "".join(draw.choices("abc de", k=40)), f"s{i % 3}", i, -i) for i in range(2000)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, mix_time int, mix_rank int")
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert sorted(map(tuple, mixed.collect())) == rows
    mixed.write.parquet(f"{tmp_path}/whole")
    mixed.write.option("maxRecordsPerFile", 9).parquet(f"{tmp_path}/split")
    whole, split = (
        {r["doc_id"]: (r["shard"], r["slot"]) for r in corpus_pipeline.cut_shards(
            spark, spark.read.parquet(f"{tmp_path}/{name}"), str(tmp_path)).collect()}
        for name in ("whole", "split"))
    order = sorted(whole, key=whole.get)
    assert order == sorted(split, key=split.get) and len(order) == 2000
