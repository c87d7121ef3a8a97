"""Benchmark items found inside documents, also when slightly reworded.

A document is read in windows as long as an item; a shorter document is one
window. Each window has a SimHash of its words. Fingerprints are cut into eight
bytes, indexed with every value up to two bits away: any item within
:data:`RADIUS` bits of a window is found, since 24 differing bits are needed to
spoil all eight bytes. Found items are checked by the exact similarity of their
counted word shingles.

Every window is looked at in which enough shingles of items of its length occur
to reach the similarity, in whatever order; no other window can reach it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
#: Items held in memory at once; a larger benchmark takes several passes.
BLOCK_ITEMS = 20_000
#: Words of a text whose bits are held at once.
PIECE_WORDS = 1 << 14

_BLANKED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                 for b in range(256))
_NEAR = np.array([[v for v in range(256) if (v ^ w).bit_count() <= 2] for w in range(256)])


def words_of(text: str) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_BLANKED).split()


def shingles_of(words: list[bytes], size: int = SHINGLE_WORDS) -> Counter:
    """Counted runs of ``size`` words; fewer words make one run."""
    size = min(size, len(words))
    return Counter(zip(*(words[i:] for i in range(size))))


def similarity(a: Counter, b: Counter) -> float:
    """Shared counts over the larger counts of two shingle counters."""
    shared = sum((a & b).values())
    return shared / max(sum((a | b).values()), 1)


def _bits(words: list[bytes]) -> np.ndarray:
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def _prints(bit_sums: np.ndarray, length: int) -> np.ndarray:
    """``(windows, 8)`` fingerprint bytes from how many words set each bit."""
    return np.packbits(2 * bit_sums > length, axis=1)


class _Known(dict):
    """Number of each word of the benchmark; 0 for all others."""

    def __missing__(self, word: bytes) -> int:
        return 0


class Items:
    """Shingle and fingerprint indexes of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        texts = [words_of(t) for _, t in items]
        self.shingles = [shingles_of(w) for w in texts]
        self.words = _Known({w: n for n, w in enumerate(sorted({w for t in texts for w in t}), 1)})
        by_size: dict[int, set[tuple[int, int]]] = defaultdict(set)
        self.prints = np.zeros((len(items), 8), np.uint8)
        self.near: dict[int, dict[tuple[int, int], list[int]]] = {}
        for number, words in enumerate(texts):
            if not words:
                continue
            length, size = len(words), min(SHINGLE_WORDS, len(words))
            self.prints[number] = _prints(_bits(words).sum(axis=0, dtype=np.int64)[None], length)[0]
            table = self.near.setdefault(length, defaultdict(list))
            for place, value in enumerate(self.prints[number]):
                for v in _NEAR[value]:
                    table[place, int(v)].append(number)
            codes = self._codes(np.array([self.words[w] for w in words]), size)
            by_size[size].update((c, length) for c in codes.tolist())
        #: For each shingle size the codes of all items, with the items' lengths.
        self.codes = {size: np.array(sorted(rows), dtype=[("code", "u8"), ("length", "i8")])
                      for size, rows in by_size.items()}

    @staticmethod
    def _codes(numbers: np.ndarray, size: int) -> np.ndarray:
        """A number for each run of ``size`` words; 0 if a word is unknown."""
        count = len(numbers) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        out, known = np.zeros(count, np.uint64), np.ones(count, bool)
        for i in range(size):
            part = numbers[i:i + count]
            known &= part > 0
            out = (out ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return np.where(known, out, 0)

    def _windows(self, numbers: np.ndarray) -> dict[int, np.ndarray]:
        """First words of the windows that may hold an item, by item length."""
        out = {}
        for size, table in self.codes.items():
            codes = self._codes(numbers, size)
            places = np.flatnonzero(codes)
            low = np.searchsorted(table["code"], codes[places], "left")
            found = np.searchsorted(table["code"], codes[places], "right") - low
            # One row for each place and length of an item with the shingle there.
            rows = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
            lengths, places = table["length"][rows], np.repeat(places, found)
            for length, count in zip(*np.unique(lengths, return_counts=True)):
                least = SIMILARITY * (1 - 1e-9) * (length - size + 1)
                if count < least:
                    continue
                here = np.zeros(len(codes) + 1, np.int64)
                here[places[lengths == length] + 1] = 1
                sums = np.cumsum(here)
                run = min(length, len(numbers)) - size + 1
                begin = np.flatnonzero(sums[run:] - sums[:-run] >= least)
                if len(begin):
                    out[int(length)] = begin
        return out

    def matches(self, text: str) -> list[tuple[int, int, int, float]]:
        """``(item, first word, words, similarity)`` of the best window for each
        item found in ``text``."""
        words = words_of(text)
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        begins = self._windows(numbers)
        best: dict[int, tuple[float, int, int]] = {}
        for at in range(0, len(words), PIECE_WORDS):
            here = {length: begin[slice(*np.searchsorted(begin, (at, at + PIECE_WORDS)))]
                    for length, begin in begins.items()}
            here = {length: begin for length, begin in here.items() if len(begin)}
            if not here:
                continue
            piece = _bits(words[at:at + PIECE_WORDS + max(here)])
            sums = np.zeros((len(piece) + 1, 64), np.int32)
            np.cumsum(piece, axis=0, out=sums[1:])
            for length, begin in here.items():
                width = min(length, len(words))
                prints = _prints(sums[begin - at + width] - sums[begin - at], width)
                for start, own in zip(begin.tolist(), prints):
                    self._compare(words[start:start + width], length, start, own, best)
        return sorted((self.ids[n], -start, width, alike)
                      for n, (alike, start, width) in best.items())

    def _compare(self, window: list[bytes], length: int, start: int, own: np.ndarray,
                 best: dict[int, tuple[float, int, int]]) -> None:
        """Keeps in ``best`` the items of ``length`` words that ``window`` matches
        better than the windows before it, as ``(similarity, -first word, words)``."""
        near = {n for place, v in enumerate(own.tolist())
                for n in self.near[length].get((place, v), ())}
        held = None
        for number in near:
            if int(np.bitwise_count(self.prints[number] ^ own).sum()) > RADIUS:
                continue
            held = held or shingles_of(window)
            alike = similarity(held, self.shingles[number])
            if alike >= SIMILARITY and (alike, -start) > best.get(number, (0, 0))[:2]:
                best[number] = (alike, -start, len(window))


def matches_in(benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> Callable[[str], Column]:
    """A function that lists the items of ``benchmark`` found in a text column.

    The benchmark is indexed in blocks of about ``block_items`` items, so that
    none is large; each block looks at every text.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    blocks = -(-items.count() // block_items) or 1

    def finder(block: int) -> Callable[[str], Column]:
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        index = Items([(r["item_id"], r["text"]) for r in part.collect()])

        @F.pandas_udf("array<struct<item_id:long,first_word:int,n_words:int,similarity:double>>")
        def find(column: pd.Series) -> pd.Series:
            names = ("item_id", "first_word", "n_words", "similarity")
            return pd.Series([[dict(zip(names, m)) for m in index.matches(t or "")]
                              for t in column], dtype=object)

        return find

    finders = [finder(block) for block in range(blocks)]
    return lambda text: F.concat(*(find(text) for find in finders))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: one row for each
    benchmark item that a document holds.

    Documents are read whole. Null and empty texts match nothing; repeated rows
    and repeated items give repeated rows; items of fewer than five words must
    occur as they are. Either table may be empty.
    """
    return docs.select("doc_id", F.inline(matches_in(benchmark)("text")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.where(F.size(matches_in(benchmark)("text")) == 0)
