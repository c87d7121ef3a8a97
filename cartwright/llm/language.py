"""Language of whole texts, by a small bidirectional gated recurrent network.

The network reads UTF-8 bytes in segments, forwards and backwards, and gives
every byte position a probability for each language. A document's probabilities
are the mean over its positions. It is trained by backpropagation through time
on the driver, on a bounded sample of labelled documents.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import sample_rows

HIDDEN = 6
SEGMENT = 48
#: Labelled documents and bytes of each that training reads at most.
SAMPLE_DOCS = 4000
SAMPLE_CHARS = 400
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def _start(languages: int, hidden: int, rng: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    # Index 0 reads forwards, 1 backwards; gates: update, reset, candidate.
    return {"byte": normal(2, 3 * hidden, 256, scale=0.3),
            "state": normal(2, 3 * hidden, hidden, scale=0.5 / hidden**0.5),
            "out": normal(languages, 2 * hidden, scale=0.3),
            "bias": np.zeros((languages, 1), np.float32)}


def _step(byte: np.ndarray, state: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of one direction: new state, gates and the candidate's inner sum."""
    n = len(h)
    inner = state @ h
    gates = np.tanh(0.5 * (byte[: 2 * n] + inner[: 2 * n])) * 0.5 + 0.5
    update, reset = gates[:n], gates[n:]
    candidate = np.tanh(byte[2 * n:] + reset * inner[2 * n:])
    return candidate + update * (h - candidate), update, reset, candidate, inner[2 * n:]


def position_probabilities(w: Weights, segments: np.ndarray) -> np.ndarray:
    """``(length, languages, segments)`` from byte ``segments`` of one length.

    The same steps as in training, in place: this is where the time goes.
    """
    count, length = segments.shape
    n = w["state"].shape[2]
    steps = segments.T.astype(np.intp, order="C")
    states = np.empty((length, 2 * n, count), np.float32)
    gates, inner = np.empty((3 * n, count), np.float32), np.empty((3 * n, count), np.float32)
    half = np.repeat(np.float32([0.5, 1]), [2 * n, n])[:, None]
    for side, order in enumerate((range(length), reversed(range(length)))):
        byte, state = w["byte"][side] * half, w["state"][side] * half
        h = np.zeros((n, count), np.float32)
        for t in order:
            np.take(byte, steps[t], axis=1, out=gates, mode="clip")
            np.matmul(state, h, out=inner)
            both, candidate = gates[: 2 * n], gates[2 * n:]
            both += inner[: 2 * n]
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            inner[2 * n:] *= both[n:]
            candidate += inner[2 * n:]
            np.tanh(candidate, out=candidate)
            h -= candidate
            h *= both[:n]
            h += candidate
            states[t, side * n:(side + 1) * n] = h
    scores = w["out"] @ states + w["bias"]
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(w: Weights, segments: np.ndarray, labels: np.ndarray) -> Weights:
    """Of the mean cross-entropy over all positions, back through every step."""
    count, length = segments.shape
    hidden = w["state"].shape[2]
    steps, traces = segments.T, ([], [])
    states = np.empty((length, 2 * hidden, count), np.float32)
    for side, order in enumerate((range(length), reversed(range(length)))):
        h = np.zeros((hidden, count), np.float32)
        for t in order:
            new, *gates = _step(w["byte"][side][:, steps[t]], w["state"][side], h)
            traces[side].append((t, h, *gates))
            states[t, side * hidden:(side + 1) * hidden] = h = new
    logits = w["out"] @ states + w["bias"]
    error = np.exp(logits - logits.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[:, labels, np.arange(count)] -= 1
    error /= length * count
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    grads["out"] = np.einsum("tkb,thb->kh", error, states, optimize=True)
    grads["bias"] = error.sum(axis=(0, 2))[:, None]
    into = w["out"].T @ error
    for side in (0, 1):
        dh = np.zeros((hidden, count), np.float32)
        for t, h, update, reset, candidate, inner in reversed(traces[side]):
            dh = dh + into[t, side * hidden:(side + 1) * hidden]
            d_candidate = dh * (1 - update) * (1 - candidate**2)
            d_gates = np.concatenate([dh * (h - candidate) * update * (1 - update),
                                      d_candidate * inner * reset * (1 - reset)])
            d_inner = np.concatenate([d_gates, d_candidate * reset])
            hot = np.zeros((count, 256), np.float32)
            hot[np.arange(count), steps[t]] = 1
            grads["byte"][side] += np.concatenate([d_gates, d_candidate]) @ hot
            grads["state"][side] += d_inner @ h.T
            dh = dh * update + w["state"][side].T @ d_inner
    return grads


def _segments(text: bytes, length: int) -> np.ndarray:
    """Segments that cover all of ``text``; the last one ends where it ends.
    Shorter texts are padded with blanks."""
    data = np.frombuffer(text.ljust(length), np.uint8)
    starts = np.minimum(np.arange(0, len(data), length), len(data) - length)
    return np.lib.stride_tricks.sliding_window_view(data, length)[starts]


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, length: int = SEGMENT,
          rounds: int = 150, batch: int = 384, rate: float = 0.02,
          seed: int = 7) -> tuple[Weights, list[str]]:
    """Weights and languages learned from labelled texts, by Adam."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    w = _start(max(len(languages), 1), hidden, rng)
    if len(languages) < 2:
        return w, languages
    pieces = [_segments(t, length) for t in texts]
    data = np.concatenate(pieces)
    answers = np.repeat([languages.index(x) for x in labels], [len(p) for p in pieces])
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, rounds + 1):
        rows = rng.integers(0, len(data), batch)
        for k, g in _gradients(w, data[rows], answers[rows]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            now = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            w[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return w, languages


def predict(w: Weights, languages: list[str], texts: list[str | None],
            length: int = SEGMENT, block: int = 4096) -> tuple[list[str], list[float]]:
    """Language and its probability for each text; without letters ``und``, 0."""
    known = [i for i, t in enumerate(texts) if t and languages and any(map(str.isalpha, t))]
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    pooled = np.zeros((len(texts), max(len(languages), 1)))
    held: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def flush() -> None:
        if held:
            data, owner = np.concatenate(held), np.concatenate(owners)
            for at in range(0, len(data), block):
                means = position_probabilities(w, data[at:at + block]).mean(axis=0).T
                np.add.at(pooled, owner[at:at + block], means)
            held.clear()
            owners.clear()

    waiting = 0
    for i in known:
        pieces = _segments(texts[i].encode("utf-8", "replace"), length)
        held.append(pieces)
        owners.append(np.full(len(pieces), i))
        waiting += len(pieces)
        if waiting >= 4 * block:
            flush()
            waiting = 0
    flush()
    for i in known:
        best = int(pooled[i].argmax())
        names[i] = languages[best]
        scores[i] = float(min(1.0, pooled[i][best] / pooled[i].sum()))
    return names, scores


def held_out(id_col: str = "doc_id") -> Column:
    """Documents never learned from: remainder 2 of the id's CRC-32 by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def languages_table(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    Learns from ``sample_docs`` labelled documents outside the held-out part,
    taken in the order of a hash of their id, and from one passage of
    :data:`SAMPLE_CHARS` characters in each. Predictions see the text alone.
    Null texts and texts without letters are ``und`` with score 0, as is every
    text when nothing is labelled; an empty table gives an empty result.
    """
    span = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id"), span) + 1).cast("int")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    passages = labelled.select(  # cut first, so that no whole text reaches the driver
        "doc_id", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), "lang")
    sample = sample_rows(passages, F.xxhash64(F.lit(5), "doc_id"), sample_docs).toPandas()
    w, languages = train([t.encode() for t in sample["text"]], list(sample["lang"]))

    @F.pandas_udf("lang_pred string, score double")
    def named(texts: pd.Series) -> pd.DataFrame:
        names, scores = predict(w, languages, [t or None for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.select("doc_id", held_out().alias("held_out"), named("text").alias("named")).select(
        "doc_id", "held_out", "named.*")
