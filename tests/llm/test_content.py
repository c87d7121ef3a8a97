"""Languages, quality, licences, address lists and benchmark items in texts.
All texts are made up for the tests."""

from __future__ import annotations

import random
import textwrap
import zlib
from datetime import datetime

from cartwright.llm.decontamination import (
    PIECE_WORDS,
    Items,
    benchmark_matches,
    drop_contaminated,
    matches_in,
)
from cartwright.llm.language import languages_table
from cartwright.llm.licenses import MARKS, SENTENCES, license_table, normal
from cartwright.llm.quality import drop_low_quality, quality_scores
from cartwright.llm.url_lists import host_of, judge_captures

ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used "
           "to endorse or promote products derived from this software without specific prior "
           "written permission")
SYLLABLES = {"north": ["sk", "jor", "ål", "vik", "en"], "south": ["la", "mo", "ri", "za", "ño"]}


def _prose(draw: random.Random, parts: list[str], words: int) -> str:
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, _prose(draw, SYLLABLES[lang], 40), lang) for i in range(300)
            for lang in [draw.choice(["north", "south"])]]
    odd = [(900, None, "north"), (901, "", None), (902, "12 + 3!", "south"), (903, "la mo " * 30_000, None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + odd + rows[:1]],
                                 "doc_id long, text string, lang string, score double")
    found = languages_table(docs).collect()
    got = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) + 5
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    held = [(got[i]["lang_pred"], lang) for i, _, lang in rows if got[i]["held_out"]]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert got[903]["lang_pred"] == "south" and all(0 <= r["score"] <= 1 for r in found)
    assert languages_table(docs.limit(0)).count() == 0


def test_large_ids_stay_as_they_are_beside_a_null_one(spark):
    ids = [(1 << 60) + 1, None, 7]
    docs = spark.createDataFrame([(i, "la mo ri", "south") for i in ids],
                                 "doc_id long, text string, lang string").coalesce(1)
    assert [r["doc_id"] for r in languages_table(docs).collect()] == ids


def test_quality_of_held_out_texts(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        text = _prose(draw, SYLLABLES["south"], 60).capitalize() + "."
        good = i % 4 > 0
        rows.append((i, text if good else text.replace(" ", "$$$ ") if i % 8 else "buy " * 50, 7))
        labels.append((i, int(good)))
    rows += [(900, None, 7), (901, "", 7), (902, "la mo ri " * 30_000, 7), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    marks = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, quality int")
    docs_only = docs.drop("quality")
    found = quality_scores(docs_only, marks).collect()
    got = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    held = [(got[i]["predicted"], q) for i, q in labels if got[i]["held_out"]]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    kept = drop_low_quality(docs_only, marks)
    assert kept.count() == sum(r["predicted"] for r in found) and kept.columns == docs_only.columns
    assert quality_scores(docs_only.limit(0), marks).count() == 0
    assert {r["predicted"] for r in quality_scores(docs_only, marks.limit(0)).collect()} == {1}


def test_licences_by_sentence_rules(spark):
    assert all(any(m in s.lower() for m in MARKS) for s in SENTENCES.values())
    assert len({normal(s) for s in SENTENCES.values()}) == len(SENTENCES)
    mit = "{mit-grant}: {mit-include}. {mit-as-is}."
    bsd = "{bsd-grant}:\n1. {bsd-source}.\n2. {bsd-binary}.\n"
    for name, sentence in SENTENCES.items():
        mit, bsd = mit.replace("{" + name + "}", sentence), bsd.replace("{" + name + "}", sentence)
    wrapped = mit.replace(" of ", " of\n")
    cases = [
        (1, "Some words without an end\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (2, "Text. RELEASED under the  MIT License.", ["MIT"]),
        (3, wrapped, ["MIT"]), (4, bsd, ["BSD-2-Clause"]),
        (5, bsd + "3. " + ENDORSE + ".", ["BSD-3-Clause"]),
        (6, SENTENCES["mit-as-is"] + ". " + SENTENCES["mit-include"] + ".", []),
        (7, "We like the MIT License.", []), (8, None, []), (9, "", []),
        (10, "word " * 40_000 + "\nReleased under the MIT License.\n"
             "Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in cases],
                                 "doc_id long, text string, licenses string")
    assert {r["doc_id"]: r["licenses"] for r in license_table(docs).collect()} == {
        i: names for i, _, names in cases}
    assert license_table(docs.limit(0)).count() == 0


def test_licences_of_whole_wrapped_files(spark):
    def file(title, *parts, prefix="", gap="\n"):
        lines = [title, "", "Copyright (c) 2020 Some Holder"]
        for part in parts:
            lines += ["", *textwrap.wrap(part, 76)]
        return gap.join((prefix + line).rstrip() for line in lines) + "\n"

    text = SENTENCES
    mit = [text["mit-grant"] + ":", text["mit-include"] + ".", text["mit-as-is"] + ". IN NO EVENT."]
    bsd = [text["bsd-grant"] + ":", "1. " + text["bsd-source"] + ".", "2. " + text["bsd-binary"] + "."]
    cases = [
        (file("MIT License", *mit), ["MIT"]), (file("MIT License", *mit, prefix=" * "), ["MIT"]),
        (file("MIT License", *mit, gap="\r\n"), ["MIT"]),
        (file("ISC License", text["isc-grant"] + "."), ["ISC"]),
        (file("BSD 2-Clause License", *bsd), ["BSD-2-Clause"]),
        (file("BSD 3-Clause License", *bsd, "3. " + ENDORSE + "."), ["BSD-3-Clause"]),
        ("\n".join(bsd) + "\n3. " + textwrap.fill(ENDORSE, 76) + ".", ["BSD-3-Clause"]),
        ("\n\n".join(textwrap.wrap(" ".join(mit), 76)), ["MIT"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in license_table(docs).collect()} == {
        i: names for i, (_, names) in enumerate(cases)}


def test_the_licence_that_the_clauses_add_up_to(spark):
    """Holders are made up; the clauses are those of the public licences."""
    text = SENTENCES
    start = f"{text['bsd-grant']}:\n\n1. {text['bsd-source']}.\n2. {text['bsd-binary']}.\n"
    end = ('\nTHIS SOFTWARE IS PROVIDED BY SOME HOLDER "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES '
           "ARE DISCLAIMED.\n")
    company = "3. " + ENDORSE.replace("the copyright holder", "Some Widgets Inc.") + ".\n"
    advertising = ("3. All advertising materials mentioning features or use of this software must display "
                   "the following acknowledgement: This product includes software developed by Some Lab.\n")
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}"
    fsf = "as published by\nthe Free Software Foundation"
    later = "(at your option) any later version.\n"
    cases = [
        (start + end, ["BSD-2-Clause"]), (start, ["BSD-2-Clause"]),
        (start + company + end, ["BSD-3-Clause"]),
        (start + "3. The name of Some Person may not be used to endorse or promote products derived from "
                 "this software without specific prior written permission.\n" + end, ["BSD-3-Clause"]),
        (start + advertising + company.replace("3", "4") + end, ["BSD-4-Clause"]),
        (start + "3. Nobody may use this software on Sundays.\n" + end, []),
        (start + end + "\n\n" + start + company + end, ["BSD-2-Clause", "BSD-3-Clause"]),
        (gnu.format("library", "Lesser General Public License") + f" {fsf}; either\nversion 2.1 of the "
         f"License, or {later}", ["LGPL-2.1-or-later"]),
        (gnu.format("program", "General Public License") + f" {fsf}, either version 3 of the License, or\n"
         + later, ["GPL-3.0-or-later"]),
        (gnu.format("program", "General Public License") + f" {fsf}; version 2 of the License.\n",
         ["GPL-2.0-only"]),
        (gnu.format("program", "General Public License") + f" version 2 {fsf}.\n", ["GPL-2.0-only"]),
        (text["mpl-notice"] + ". If a copy of the MPL was not distributed with this\nfile, You can obtain "
         "one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ("// SPDX-License-Identifier: MIT\nint main;", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Apache-2.0 */\n"
         "Released under the MIT License.", ["Apache-2.0", "GPL-2.0-only", "MIT"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    assert {r["doc_id"]: r["licenses"] for r in license_table(docs).collect()} == {
        i: names for i, (_, names) in enumerate(cases)}


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    day = lambda month: datetime(2024, month, 1)
    entries = spark.createDataFrame([
        ("spam", "bad.example", True, day(2)), ("spam", "bad.example", True, day(3)),
        ("spam", "bad.example", False, day(5)), ("spam", "Bad.Example.", True, day(8)),
        ("adult", "x.bad.example", True, day(4)), ("spam", "late.example", True, day(6)),
        ("spam", "late.example", False, day(6)), (None, "ok.example", True, day(1)),
    ], "list string, domain string, listed boolean, changed_at timestamp")
    cases = [
        (1, "https://bad.example/a", 1, []), (2, "https://bad.example/a", 2, ["spam"]),
        (3, "HTTP://u:p@X.BAD.example.:80/?q", 4, ["adult", "spam"]),
        (4, "http://x.bad.example", 5, ["adult"]), (5, "http://y.x.bad.example", 9, ["adult", "spam"]),
        (6, "http://notbad.example", 9, []), (7, "http://late.example", 7, []),
        (8, None, 9, []), (9, "no address", 9, []), (10, "http://bad.example", None, []),
        (11, "http://ok.example/" + "a" * 50_000, 9, []),
    ]
    pages = spark.createDataFrame(
        [(i, u, m and day(m), "x") for i, u, m, _ in cases for _ in range(2)],
        "page_id long, url string, fetched_at timestamp, part string")
    found = judge_captures(pages, entries).collect()
    assert len(found) == 2 * len(cases)
    assert {r["page_id"]: r["listed_by"] for r in found} == {i: names for i, *_, names in cases}
    assert all(r["blocked"] == bool(r["listed_by"]) for r in found)
    assert judge_captures(pages.limit(0), entries).count() == 0
    assert judge_captures(pages, entries.limit(0)).where("blocked").count() == 0
    assert pages.select(host_of(pages["url"])).distinct().count() > 5


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("aro", "eli", "unt", "ost", "im")]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(25, 60)))) for i in range(30)]
    filler = lambda: " ".join(draw.choices(words, k=200))
    docs, want = [], set()
    for i, text in items:
        near = text.split()
        near[0] = "changed"
        docs += [(i, f"{filler()}\n{text.upper()}! {filler()}"), (100 + i, f"{' '.join(near)} {filler()}"),
                 (200 + i, filler()), (300 + i, text[: len(text) // 2])]
        want |= {(i, i), (100 + i, i)}
    docs += [(900, None), (901, ""), (902, "short item"), (903, "word " * 50_000 + items[4][1])]
    want |= {(902, 50), (903, 4)}
    bench = spark.createDataFrame(items + [(50, "Short item."), (51, None), (52, "")],
                                  "item_id long, text string")
    texts = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id long")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_matches(texts, bench).collect()} == want
    kept = drop_contaminated(texts, bench)
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    in_blocks = texts.selectExpr("doc_id", "text").select("doc_id", matches_in(bench, 7)("text").alias("m"))
    assert {(r["doc_id"], m["item_id"]) for r in in_blocks.collect() for m in r["m"]} == want
    assert benchmark_matches(texts.limit(0), bench).count() == 0
    assert benchmark_matches(texts, bench.limit(0)).count() == 0


def test_items_are_found_anywhere_in_long_texts():
    words = [f"w{i}" for i in range(40)]
    items = Items([(1, " ".join(words)), (2, " ".join(words[5:15]))])
    filler = ["other"] * (2 * PIECE_WORDS)
    for at in (0, PIECE_WORDS - 20, PIECE_WORDS, 2 * PIECE_WORDS):
        found = items.matches(" ".join(filler[:at] + words + filler[at:]))
        assert found == [(1, at, 40, 1.0), (2, at + 5, 10, 1.0)]


def test_items_with_missing_words_are_found_in_shorter_texts():
    words = [f"w{i}" for i in range(30)]
    items = Items([(1, " ".join(words)), (2, "of four words only")])
    assert items.matches(" ".join(words[:26])) == [(1, 0, 26, 22 / 26)]
    assert items.matches(" ".join(words[4:])) == [(1, 0, 26, 22 / 26)]
    assert items.matches(" ".join(words[:24])) == items.matches("of four words") == []


def test_items_with_swapped_sentences_are_found_inside_texts():
    words = [f"w{i}" for i in range(50)]
    filler = ["other"] * 70
    text = " ".join(filler + words[25:] + words[:25] + filler)
    assert Items([(1, " ".join(words))]).matches(text) == [(1, 70, 50, 42 / 50)]
