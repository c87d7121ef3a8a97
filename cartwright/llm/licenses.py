"""Licences stated in whole texts, recognised sentence by sentence.

A text is cut into sentences, each reduced to lower-case words. Known licence
sentences become identifiers, also those that name a holder in their middle; any
other becomes a mark for an unknown sentence. A licence is found where the
identifiers hold one of its rules: an ordered run of sentences. The longest rule
at each place counts. A line with an SPDX identifier names its licences itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of common licence texts and notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-long": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "mit-notice": "Released under the MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-include": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
}

#: Licence sentences that name someone, as lower-case words with a gap.
GAPPED = {
    "bsd-endorse": "neither the names? of .+ nor the names of .+ may be used to endorse or promote "
                   "products derived from this software without specific prior written permission",
    "bsd-endorse-author": "the names? of .+ may not be used to endorse or promote products derived "
                          "from this software without specific prior written permission",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must "
                       "display the following acknowledge?ment",
    "bsd-acknowledgement": "this product includes software developed by .+",
    "bsd-as-is": "this software is provided by .+ as is and any express or implied warranties .+",
}

#: Runs of sentences that state a licence.
RULES = [
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-long", "apache-compliance")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-author")),
    *(("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising",
                        "bsd-acknowledgement", endorse))
      for endorse in ("bsd-endorse", "bsd-endorse-author")),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-include", "mit-as-is")),
    ("MPL-2.0", ("mpl-notice",)),
]

# The GNU notices are alike but for the licence and its version, which follows
# after a comma or as a sentence of its own.
for _family, _kind, _versions in (("GPL", "General", ("2", "3")), ("AGPL", "Affero General", ("3",)),
                                  ("LGPL", "Lesser General", ("2.1", "3"))):
    _terms = ("you can redistribute it and/or modify it under the terms of the GNU "
              f"{_kind} Public License")
    _published = "as published by the Free Software Foundation"
    SENTENCES[f"{_family}-terms"] = f"{_terms} {_published}"
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        for _suffix, _text in (
                ("only", f"version {_version} of the License"),
                ("or-later", f"either version {_version} of the License, or (at your option) "
                             "any later version")):
            _name = f"{_family}-{_full}-{_suffix}"
            SENTENCES[f"version-{_full}-{_suffix}"] = _text
            SENTENCES[_name] = f"{_terms} {_published}, {_text}"
            RULES += [(_name, (f"{_family}-terms", f"version-{_full}-{_suffix}")), (_name, (_name,))]
        SENTENCES[f"{_family}-{_full}-named"] = f"{_terms} version {_version} {_published}"
        RULES.append((f"{_family}-{_full}-only", (f"{_family}-{_full}-named",)))

#: Sentences that end a licence. Unknown clauses before one belong to the licence,
#: so that it is not the shorter one known.
CLOSING = ("bsd-as-is", "mit-as-is")

#: Every known sentence holds one of these; texts without them need no scan.
MARKS = ("licens", "copyright", "permi", "redistribut", "warrant", "free software")

_WORDS = "[^a-z0-9]+"
_UNKNOWN = "?"
# An end mark after an abbreviation ends no sentence.
_ENDS = r"(?<=[.;:!?])(?<!\b(?:inc|ltd|corp|co|v)\.)\s+"
#: Where sentences end in each reading of a text: also at every line break, also
#: at lines without words, and at end marks alone. Single lines are notices;
#: the clauses of a whole licence are read by paragraph.
READINGS = {"lines": _ENDS + r"|\n+", "paragraphs": _ENDS + r"|\n[^a-z0-9\n]*\n", "joined": _ENDS}
_SPDX = (r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+"
         r"\(*[\w.+-]+\)*)*)")


def normal(sentence: str) -> str:
    """The sentence as lower-case words."""
    return re.sub(_WORDS, " ", sentence.lower()).strip()


def _identifiers(lowered: Column, ends: str) -> Column:
    """Identifiers of the sentences of a text, in order."""
    known = F.create_map(*(F.lit(x) for name, s in SENTENCES.items() for x in (normal(s), name)))

    def identifier(sentence: Column) -> Column:
        words = F.regexp_replace(F.trim(F.regexp_replace(sentence, _WORDS, " ")), r"^\d+ ", "")
        gapped = [F.when(words.rlike(f"^{text}$"), F.lit(name)) for name, text in GAPPED.items()]
        return F.when(words.rlike("[a-z]"), F.coalesce(known[words], *gapped, F.lit(_UNKNOWN)))

    return F.array_compact(F.transform(F.split(lowered, ends), identifier))


def _run(names: tuple[str, ...]) -> str:
    return "".join(f"<{name}>" for name in names)


def _licenses(identifiers: Column, rules: list[tuple[str, tuple[str, ...]]]) -> Column:
    """Licences whose ``rules`` the identifiers hold, the longest at each place."""
    closed = f"(?!(?:{re.escape(_run((_UNKNOWN,)))})+(?:{'|'.join(_run((c,)) for c in CLOSING)}))"
    runs = sorted((_run(run) for _, run in rules), key=lambda r: -r.count("<"))
    pattern = f"((?:{'|'.join(map(re.escape, runs))}){closed})"
    stated = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    names = F.create_map(*(F.lit(x) for name, run in rules for x in (_run(run), name)))
    return F.transform(F.regexp_extract_all(stated, F.lit(pattern), F.lit(1)), lambda run: names[run])


def _spdx(text: Column) -> Column:
    """Licences named by SPDX lines; exceptions after WITH are left out."""
    stated = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " OR ")
    plain = F.regexp_replace(F.regexp_replace(stated, r"\s+WITH\s+\S+", ""), r"[()]", "")
    return F.filter(F.split(plain, r"\s+(?:AND|OR)\s+"), lambda name: name != "")


def license_table(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` for every document: the names of the
    licences it states, sorted, and the identifiers of its licence sentences.

    Sentences end at end marks and, in a first reading, at line breaks. A second
    reading joins the lines of a paragraph, for wrapped licence texts below a
    title; a third joins all lines, for texts with a blank line after each.
    ``sentences`` comes from the reading that knows most. Null and empty texts
    and texts without licence sentences give empty arrays; repeated rows give
    repeated rows; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains(F.lower(text), F.lit(mark))
    none = F.array().cast("array<string>")
    read = docs.select("doc_id", F.when(marked, text).alias("_text")).select(
        "doc_id", F.coalesce(_spdx(F.col("_text")), none).alias("spdx"),
        *(F.coalesce(_identifiers(F.lower("_text"), ends), none).alias(name)
          for name, ends in READINGS.items()))
    notices = [(name, run) for name, run in RULES if len(run) == 1]
    known = {name: F.filter(name, lambda s: s != _UNKNOWN) for name in READINGS}
    most = F.greatest(*(F.size(names) for names in known.values()))
    return read.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.concat(
            "spdx", *(_licenses(F.col(name), notices if name == "lines" else RULES)
                      for name in READINGS)))).alias("licenses"),
        F.coalesce(*(F.when(F.size(names) == most, names) for names in known.values()))
        .alias("sentences"))
