"""Repeated passages, near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cartwright.llm.components import connected_components
from cartwright.llm.embeddings import embedding_groups
from cartwright.llm.passages import remove_repeats
from cartwright.llm.simhash import drop_near_copies, linked_fingerprints, simhash_groups


def _removed(docs: dict[int, bytes], length: int) -> dict[int, bytearray]:
    """Marks of the bytes covered by a string that starts in a smaller id."""
    seen, out = {}, {}
    for doc, text in sorted(docs.items()):
        marks = out[doc] = bytearray(len(text))
        own = {text[p:p + length] for p in range(len(text) - length + 1)}
        for p in range(len(text) - length + 1):
            if text[p:p + length] in seen:
                marks[p:p + length] = b"\1" * length
        seen.update(dict.fromkeys(own))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    draw = random.Random(seed)
    letters = ["a", "b", "é", " ", "\0"] if seed == 1 else list("the quick fox")
    texts = ["".join(draw.choices(letters, k=draw.randrange(300))) for _ in range(40)]
    for _ in range(40):  # passages taken from other texts, some cut short or edited
        source = draw.choice(texts)
        at = draw.randrange(len(source) + 1)
        texts.append(draw.choice(texts)[:90] + source[at:at + draw.randrange(120)] + "#" + source[:70])
    texts += [None, "", "x" * 49, "x" * 50, "x" * 400, "long " * 40_000, texts[3], texts[3]]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, origin int")
    want = _removed({i: (t or "").encode() for i, t, *_ in rows}, 50)
    got = {r["id"]: r for r in remove_repeats(docs).collect()}
    assert got.keys() == want.keys()
    for doc, text, *_ in rows:
        data, marks = (text or "").encode(), bytearray(len((text or "").encode()))
        for span in got[doc]["spans"]:
            marks[span["start"]:span["stop"]] = b"\1" * (span["stop"] - span["start"])
        assert marks == want[doc]
        assert got[doc]["kept"] == bytes(b for b, m in zip(data, marks) if not m)
        assert got[doc]["n_bytes"] == len(data)


def test_repeated_passages_of_odd_rows(spark):
    passage = "a passage that is surely longer than fifty bytes, said twice"
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, passage), (None, passage)],
                                 "doc_id long, text string")
    kept = sorted((r["id"] or 99, bytes(r["kept"])) for r in remove_repeats(docs).collect())
    assert kept == [(1, passage.encode()), (2, b""), (2, b""), (99, b"")]
    assert remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(docs, length=16)


def _print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least(ids, links):
    least = {i: i for i in ids}
    while True:
        old = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if old == least:
            return least


def test_simhash_groups_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=400)) for _ in range(12)]
    for text in texts[:6]:
        for _ in range(8):
            changed = text.split()
            changed[draw.randrange(400)] = draw.choice(words)
            texts.append("\t".join(changed).upper())
    texts += [texts[0], texts[0], None, "", " \n", "one two", "ONE  two", "w1 " * 30_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, bits string, component_id string")
    prints = [_print(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert len(links) > 60
    got = {r["id"]: r for r in simhash_groups(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == dict(enumerate(prints))
    least = _least(range(len(texts)), links)
    assert {i: r["component_id"] for i, r in got.items()} == least
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(least.values())
    assert simhash_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_among_odd_rows(spark):
    draw = random.Random(8)
    one, two, three = (" ".join(draw.choices("abcdefghij", k=60)) for _ in range(3))
    rows = [(4, one), (4, one), (7, one), (4, two), (9, two), (None, two),
            (None, three), (None, three), (11, None), (12, "")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lead string")
    kept = drop_near_copies(docs).collect()
    assert sorted((r["doc_id"] or 99, r["text"] or "") for r in kept) == sorted(
        [(4, one), (4, two), (99, three), (11, "")])
    assert drop_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 3, 10])
def test_linked_fingerprints_match_brute_force(spark, max_bits):
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for value in list(prints):
        for flips in range(1, 14):
            prints.add(value ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long"), max_bits)
    got = sorted((r["a"], r["b"]) for r in found.collect())
    assert got == sorted((a, b) for a in signed for b in signed if a < b and (
        (a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)


def test_components_of_a_long_path_and_odd_links(spark):
    rows = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 100), (7, 7), (None, 3), (200, 200)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {(r["id"], r["component_id"]) for r in found} == {
        *((i, 1) for i in range(1, 61)), (99, 99), (100, 99)}
    assert len(found) == 62


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 12))
    rows = [(centres[i % 30] + rng.standard_normal(12) * 0.05 * (i % 4), i % 3) for i in range(300)]
    vectors = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    vectors += [(300 + i, vectors[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11,
           [float("inf")] + [1.0] * 11]
    vectors += [(400 + i, v, 0) for i, v in enumerate(odd)]
    vectors += [(500, vectors[0][1], None), (501, [1.0, 2.0], 0), (502, [2.0, 4.0], 0)]
    frame = spark.createDataFrame([(*v, 1) for v in vectors],
                                  "vec_id long, embedding array<float>, label int, strip int")
    got = {r["vec_id"]: r for r in embedding_groups(frame).collect()}
    sound = {i: (np.array(v, np.float64), label) for i, v, label in vectors
             if i < 400 or i > 500}
    links = []
    for a, (x, label) in sound.items():
        for b, (y, other) in sound.items():
            if b < a and label == other and len(x) == len(y) and (
                    x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98):
                links.append((a, b))
    assert len(links) > 100
    least = _least([v[0] for v in vectors], links)
    for i, *_ in vectors:
        n = sum(i in pair for pair in links)
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (
            n, least[i], least[i] == i)
    assert embedding_groups(frame.limit(0)).count() == 0
