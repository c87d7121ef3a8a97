"""Quality score of whole texts, from random-indexing word vectors.

Every word has a fixed sparse random index vector. A word's meaning vector adds
up the index vectors of its neighbours in the training texts. A document is the
mean of its words' meaning vectors; a two-layer network turns that mean into a
score, and a temperature fitted on texts kept aside makes scores probabilities.
Words that training has not met count as their shape, such as ``Aa.`` for a
capitalised word that ends a sentence. A word that repeats the one before it
counts as a repeat, whatever the word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import sample_rows

DIMENSIONS = 64
#: Labelled documents and characters of each that training reads at most.
SAMPLE_DOCS = 5000
SAMPLE_CHARS = 1500
#: A word needs this many uses in the sample for a vector of its own.
LEAST_USES = 5
#: Documents scoring at least this much count as good.
THRESHOLD = 0.3

#: Stands for a word equal to the one before it; blanks keep it out of texts.
REPEAT = b" ="
_REPEATS = re.compile(rb"(.)\1+", re.DOTALL)
_CLASSES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128
    else ord("0") if 48 <= b <= 57 else b for b in range(256))


def shape(word: bytes) -> bytes:
    """Letter case, digits and punctuation of a word, runs written once."""
    return b" " + _REPEATS.sub(rb"\1", word.translate(_CLASSES))


class Vocabulary(dict):
    """Row of each known word; other words find the row of their shape, or row
    0. Found words are kept for the next texts, up to a fixed number."""

    KEPT = 400_000

    def __missing__(self, word: bytes) -> int:
        row = self.get(shape(word), 0)
        if len(self) < self.KEPT:
            self[word] = row
        return row


def rows_of(table: Vocabulary, text: bytes) -> np.ndarray:
    """Vocabulary row of each word of ``text``."""
    words = text.split()
    rows = np.fromiter(map(table.__getitem__, words), np.int32, len(words))
    again = np.fromiter(map(eq, words[1:], words), bool, max(len(words) - 1, 0))
    rows[1:][again] = table[REPEAT]
    return rows


def _index_vectors(count: int, dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Eight random places of each row hold plus or minus one."""
    out = np.zeros((count, dimensions), np.float32)
    places = rng.random((count, dimensions)).argpartition(8, axis=1)[:, :8]
    np.put_along_axis(out, places, rng.choice(np.float32([-1, 1]), (count, 8)), axis=1)
    return out


def word_vectors(texts: list[bytes], dimensions: int = DIMENSIONS, reach: int = 2,
                 seed: int = 11) -> tuple[Vocabulary, np.ndarray]:
    """Vocabulary and unit meaning vectors learned from ``texts``. A word's own
    index vector takes part, so that rare words stay apart."""
    rng = np.random.default_rng(seed)
    uses = Counter(w for t in texts for w in t.split())
    known = sorted(w for w, n in uses.items() if n >= LEAST_USES)
    shapes = Counter()
    for word, n in uses.items():
        shapes[shape(word)] += n
    names = [REPEAT, *known] + sorted(s for s, n in shapes.items() if n >= LEAST_USES)
    table = Vocabulary({name: row for row, name in enumerate(names, 1)})
    index = _index_vectors(len(names) + 1, dimensions, rng)
    vectors = index.copy()
    for text in texts:
        rows = rows_of(table, text)
        for gap in range(1, reach + 1):
            if len(rows) > gap:
                np.add.at(vectors, rows[gap:], index[rows[:-gap]])
                np.add.at(vectors, rows[:-gap], index[rows[gap:]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    return table, vectors + index * np.float32(0.25)


def pooled(table: Vocabulary, vectors: np.ndarray, text: bytes) -> np.ndarray:
    rows = rows_of(table, text)
    if not len(rows):
        return np.zeros(vectors.shape[1], np.float32)
    counts = np.bincount(rows) if len(rows) > len(vectors) else None
    total = vectors[rows].sum(axis=0) if counts is None else counts @ vectors[: len(counts)]
    return (total / len(rows)).astype(np.float32)


class Network:
    """Two layers with a calibrated output, trained on pooled vectors."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 24,
                 rounds: int = 600, rate: float = 0.01, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.mean = features.mean(axis=0)
        self.spread = features.std(axis=0) + 1e-6
        aside = np.arange(len(labels)) % 5 == 0
        x, y = self._scaled(features[~aside]), labels[~aside].astype(np.float64)
        self.parts = [rng.standard_normal((features.shape[1], hidden)) / features.shape[1] ** 0.5,
                      np.zeros(hidden), rng.standard_normal(hidden) / hidden**0.5, np.zeros(1)]
        first, second = ([np.zeros_like(p) for p in self.parts] for _ in range(2))
        self.temperature = 1.0
        for step in range(1, rounds + 1):
            inner, out = self._forward(x)
            error = (1 / (1 + np.exp(-out)) - y) / len(y)
            back = np.outer(error, self.parts[2]) * (1 - inner**2)
            grads = [x.T @ back + 1e-4 * self.parts[0], back.sum(axis=0),
                     inner.T @ error + 1e-4 * self.parts[2], error.sum(keepdims=True)]
            for i, g in enumerate(grads):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.01 * (g * g - second[i])
                self.parts[i] -= rate * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
        out, y = self._forward(self._scaled(features[aside]))[1], labels[aside]
        choices = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(y > 0, -out, out) / t).mean() for t in choices]
        self.temperature = float(choices[int(np.argmin(losses))])

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.parts[0] + self.parts[1])
        return inner, inner @ self.parts[2] + self.parts[3]

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = self._forward(self._scaled(features))[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def held_out(id_col: str = "doc_id") -> Column:
    """Documents never learned from: ids whose CRC-32 is divisible by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def quality_scorer(docs: DataFrame, labels: DataFrame,
                   sample_docs: int = SAMPLE_DOCS) -> Callable[[str], Column]:
    """A function that scores a text column from 0 to 1.

    Learns from at most ``sample_docs`` labelled documents outside the held-out
    part, taken in the order of a hash of their id, and from a passage of up to
    :data:`SAMPLE_CHARS` characters in each. Scores see the whole text and
    nothing else. Null and empty texts are scored as texts without words.
    Without labels of both kinds, every score is the share of good labels, or 1
    if there are none.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select(
        "doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = sample_rows(known, F.xxhash64(F.lit(8), "doc_id"), sample_docs)
    span = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id"), span) + 1).cast("int")
    # The chosen labels are at most sample_docs small rows.
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"),
                      "quality").toPandas().sort_values(["doc_id", "text"]))
    texts, marks = [t.encode() for t in sample["text"]], sample["quality"].to_numpy()
    constant = float(marks.mean()) if len(marks) else 1.0
    table, vectors = word_vectors(texts)
    network = (Network(np.stack([pooled(table, vectors, t) for t in texts]), marks)
               if 0 < constant < 1 and len(marks) >= 10 else None)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        if network is None or column.empty:
            return pd.Series(np.full(len(column), constant))
        return pd.Series(network.scores(np.stack(
            [pooled(table, vectors, (t or "").encode()) for t in column])))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame,
                   sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; repeated rows
    give repeated rows and an empty table gives an empty result."""
    score = quality_scorer(docs, labels, sample_docs)
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good, with all their columns."""
    return docs.where(quality_scorer(docs, labels)("text") >= THRESHOLD)
