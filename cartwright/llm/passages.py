"""Long passages that documents repeat from earlier documents, byte for byte.

A string of ``length`` bytes that occurs in several documents has the same
smallest 16-byte hash in each of them. Every document is therefore cut into
short contexts, one for each run of strings with the same smallest hash, and
contexts travel by that hash: all occurrences of a string meet in one place.

There, contexts that share their hash across documents enter a suffix array
with the lengths of common prefixes. A scan with a stack walks its tree of
common-prefix intervals. An interval whose occurrences all follow the same byte
is part of a longer repeat and is passed over; each other interval is a maximal
repeat, and all its occurrences outside its first document are reported, not
just neighbours in the array.

Most contexts are unique, so short marks of their hashes travel first; only
contexts whose mark occurs again follow with their bytes. Equal contexts are
merged before they travel and again where they meet, so a passage that a third
of the corpus repeats does not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import shuffle_partitions

LENGTH = 50
GRAM = 16
#: Text bytes worked on at once.
SLICE_BYTES = 2 << 20
#: Groups of contexts, and of documents, for each shuffle partition.
GROUPS_PER_PARTITION = 2
#: Stands for a null document id, which counts as the largest.
NO_ID = np.iinfo(np.int64).max

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93], np.uint64)
_SPAN = np.dtype([("doc", "i8"), ("start", "i4"), ("stop", "i4")])
_CONTEXT = np.dtype([("doc", "i8"), ("start", "i4"), ("left", "u1"), ("size", "u1")])


def _pack(*parts: np.ndarray, level: int = 1) -> bytes:
    """Arrays as compressed bytes, each by its size."""
    raw = [np.ascontiguousarray(p).view(np.uint8).reshape(-1) for p in parts]
    head = np.array([len(r) for r in raw], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=level).compress(head + b"".join(map(memoryview, raw)))


def _unpack(blob: bytes, count: int) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    ends = np.concatenate([[0], np.cumsum(data[: 8 * count].view(np.int64))]) + 8 * count
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _pack_spans(spans: np.ndarray) -> bytes:
    """Sorted spans by column, as steps, which compress well."""
    return _pack(np.diff(spans["doc"], prepend=0), np.diff(spans["start"], prepend=np.int32(0)),
                 spans["stop"] - spans["start"])


def _unpack_spans(blob: bytes) -> np.ndarray:
    doc, start, size = _unpack(blob, 3)
    spans = np.zeros(len(start) // 4, _SPAN)
    spans["doc"] = np.cumsum(doc.view(np.int64))
    spans["start"] = np.cumsum(start.view(np.int32), dtype=np.int32)
    spans["stop"] = spans["start"] + size.view(np.int32)
    return spans


def _gram_hashes(flat: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hash of the 16 bytes from each place; ``flat`` goes on 16 bytes further."""
    eight = np.ndarray((len(flat) - 7,), "<u8", flat, strides=(1,))
    if isinstance(at, slice):
        low, high = eight[at], eight[at.start + 8:at.stop + 8]
    else:
        low, high = eight[at], eight[at + 8]
    out = low * _ODD[0]
    out ^= out >> np.uint64(32)
    out += high
    out *= _ODD[1]
    out ^= out >> np.uint64(29)
    out *= _ODD[2]
    out ^= out >> np.uint64(32)
    return out


def _content_hashes(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of ``size`` bytes from each place ``first``, for 16 to 96 bytes."""
    out = size.astype(np.uint64)
    for k, odd in enumerate(_ODD):
        out = (out ^ _gram_hashes(flat, first + np.minimum(GRAM * k, size - GRAM))) * odd
        out ^= out >> np.uint64(31)
    return out


def _rows(flat: np.ndarray, first: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """``(places, width)`` bytes from each place, zero beyond ``size``."""
    out = np.lib.stride_tricks.sliding_window_view(flat, width)[first]
    out[np.arange(width) >= size[:, None]] = 0
    return out


def _contexts(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
              length: int) -> tuple[np.ndarray, ...]:
    """First place, size, place of the smallest hash, that hash and the document
    of every context of the documents in ``flat``."""
    total, reach = int(starts[-1] + sizes[-1]), length - GRAM + 1
    hashes = _gram_hashes(flat, slice(0, total))
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(total, dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    whole = np.zeros(total + 1, np.int8)
    long = sizes >= length
    np.add.at(whole, starts[long], 1)
    np.add.at(whole, starts[long] + sizes[long] - length + 1, -1)
    place = np.flatnonzero(np.cumsum(whole[:-1], dtype=np.int8))
    anchor = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if not len(place):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    first = place[new]
    last = place[np.concatenate([new[1:], [True]])]
    anchor = anchor[new]
    return (first, last - first + length, anchor, hashes[anchor],
            np.searchsorted(starts, first, "right") - 1)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of rows equal in all ``keys``."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(keys[0]) - 1, bool)
    for key in keys:
        new |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _merge_equal(content: np.ndarray, gram: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorts contexts by content. Returns the order, the start of each run of
    equal contexts, and which rows, in order, lie outside the run's first document."""
    order = np.lexsort((gram, content))
    runs = _runs(content[order], gram[order])
    least = np.minimum.reduceat(doc[order], runs) if len(runs) else doc[:0]
    later = doc[order] > np.repeat(least, np.diff(np.append(runs, len(order))))
    return order, runs, later


class _Slice:
    """Contexts of some documents, each distinct one in its first document only,
    and the spans of those left out."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], length: int, groups: int) -> None:
        self.width = 2 * length - GRAM
        self.flat = np.frombuffer(b"".join([*texts, bytes(self.width + 2 * GRAM)]), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        first, size, anchor, gram, owner = _contexts(self.flat, starts, sizes, length)
        order, _, later = _merge_equal(
            _content_hashes(self.flat, first, size), gram, ids[owner])
        known, kept = order[later], np.sort(order[~later])
        self.spans = np.zeros(len(known), _SPAN)
        self.spans["doc"] = ids[owner[known]]
        self.spans["start"] = first[known] - starts[owner[known]]
        self.spans["stop"] = self.spans["start"] + size[known]
        self.first = first[kept]
        self.head = np.zeros(len(kept), _CONTEXT)
        self.head["doc"] = ids[owner[kept]]
        self.head["start"] = self.first - starts[owner[kept]]
        self.head["left"], self.head["size"] = anchor[kept] - self.first, size[kept]
        mixed = gram[kept] * _ODD[3]
        self.mark = mixed.astype(np.uint32)
        self.part = ((mixed >> np.uint64(36)) % np.uint64(groups)).astype(np.int32)

    def rows(self, which: np.ndarray) -> np.ndarray:
        return _rows(self.flat, self.first[which], self.head["size"][which], self.width)


def _grouped(part: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """A stable order by ``part``, and ``(part, from, to)`` of its runs."""
    order = np.argsort(part, kind="stable")
    bounds = _runs(part[order])
    return order, [(int(part[order[a]]), int(a), int(b))
                   for a, b in zip(bounds, np.append(bounds[1:], len(order)))]


def _marks(slices: Iterator[_Slice]) -> Iterator[tuple[int, bytes]]:
    """Marks of all contexts of a group of documents, by the part they go to."""
    marks, parts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int32)]
    for piece in slices:
        marks.append(piece.mark)
        parts.append(piece.part)
    order, runs = _grouped(np.concatenate(parts))
    marks = np.concatenate(marks)[order]
    for part, a, b in runs:
        yield part, marks[a:b].tobytes()


def _repeated_marks(blobs: list[bytes]) -> list[bytes | None]:
    """For each blob of marks, a bit per mark: whether it occurs again in any
    blob; None if none does."""
    marks = np.frombuffer(b"".join(blobs), np.uint32)
    order = np.argsort(marks)
    same = marks[order[1:]] == marks[order[:-1]]
    again = np.zeros(len(marks), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    ends = np.cumsum([0, *(len(b) // 4 for b in blobs)])
    return [np.packbits(again[a:b]).tobytes() if again[a:b].any() else None
            for a, b in zip(ends, ends[1:])]


def _chosen(slices: Iterator[_Slice], repeated: dict[int, bytes],
            groups: int) -> Iterator[tuple[int, bytes]]:
    """Packed contexts whose mark is repeated, by the part they go to; spans
    found within the slices go along."""
    bits = {p: np.unpackbits(np.frombuffer(b, np.uint8)) for p, b in repeated.items()}
    start = np.full(groups, -1, np.int64)  # of each part's bits, joined
    at = 0
    for part, own in bits.items():
        start[part], at = at, at + len(own)
    joined = np.concatenate([np.zeros(0, np.uint8), *bits.values()]).astype(bool)
    seen = np.zeros(groups, np.int64)
    heads, rows, parts, spans = [], [], [], [np.zeros(0, _SPAN)]
    for piece in slices:
        order, runs = _grouped(piece.part)
        rank = np.zeros(len(order), np.int64)
        for part, a, b in runs:
            rank[order[a:b]] = np.arange(seen[part], seen[part] + b - a)
            seen[part] += b - a
        open_ = np.flatnonzero(start[piece.part] >= 0)
        which = open_[joined[start[piece.part[open_]] + rank[open_]]]
        heads.append(piece.head[which])
        rows.append(piece.rows(which))
        parts.append(piece.part[which])
        spans.append(piece.spans)
    rest = np.concatenate(spans)
    if heads:
        order, runs = _grouped(np.concatenate(parts))
        head, text = np.concatenate(heads)[order], np.concatenate(rows)[order]
        for part, a, b in runs:
            own = head[a:b]
            yield part, _pack(own["doc"], own["start"], own["left"], own["size"], text[a:b], rest)
            rest = rest[:0]
    if len(rest):
        none = np.zeros(0, np.uint8)
        yield 0, _pack(none, none, none, none, none, rest)


def maximal_repeats(common: list[int], docs: list[int], before: list[int],
                    length: int) -> Iterator[tuple[int, int]]:
    """``(row, size)`` of occurrences outside the first document of each maximal
    repeat, from a suffix array.

    ``common`` is the common prefix of each row with the next, ``docs`` the
    row's document and ``before`` the byte before it, -1 if that is not known.
    A row is reported at its longest repeat that an earlier document holds.
    """
    # Each open interval: prefix size, first document, shared byte before or
    # -1, and the rows not yet known to repeat an earlier document.
    stack: list[list] = []
    for row, (shared, doc, byte) in enumerate(zip(common, docs, before)):
        inner = [0, doc, byte, [row]]
        while stack and stack[-1][0] > shared:
            top = stack.pop()
            _join(top, inner)
            size, least, same, open_rows = top
            if same < 0:
                for r in open_rows:
                    if docs[r] > least:
                        yield r, size
            top[3] = [r for r in open_rows if docs[r] == least]
            inner = top
        if shared >= length:
            if stack and stack[-1][0] == shared:
                _join(stack[-1], inner)
            else:
                stack.append([shared, *inner[1:3], list(inner[3])])


def _join(outer: list, inner: list) -> None:
    outer[1] = min(outer[1], inner[1])
    outer[2] = outer[2] if outer[2] == inner[2] else -1
    outer[3].extend(inner[3])


def _suffix_repeats(flat: np.ndarray, base: np.ndarray, size: np.ndarray, doc: np.ndarray,
                    length: int, width: int) -> tuple[np.ndarray, ...]:
    """Context, offset and size of the repeats among contexts at ``base``."""
    count = size - length + 1
    context = np.repeat(np.arange(len(base)), count)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    rest = size[context] - offset
    shortest = np.argsort(rest, kind="stable")  # a text that ends sorts before its extensions
    context, offset, rest = context[shortest], offset[shortest], rest[shortest]
    rows = _rows(flat, base[context] + offset, rest, width)
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    context, offset, rest, rows = context[order], offset[order], rest[order], rows[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.append(np.minimum(common, np.minimum(rest[1:], rest[:-1])), 0)
    common[common < length] = 0
    linked = (common > 0) | np.concatenate([[False], common[:-1] > 0])
    context, offset, common = context[linked], offset[linked], common[linked]
    before = np.where(offset > 0, flat[base[context] + offset - 1].astype(np.int64), -1)
    found = np.array(list(maximal_repeats(
        common.tolist(), doc[context].tolist(), before.tolist(), length)), np.int64).reshape(-1, 2)
    return context[found[:, 0]], offset[found[:, 0]], found[:, 1]


def _meet(blobs: list[bytes], length: int, suffixes: int = 200_000) -> np.ndarray:
    """Spans of all repeats among the packed contexts of one group."""
    width = 2 * length - GRAM
    parts = [_unpack(b, 6) for b in blobs]
    doc, start, left, size, text, spans = (
        np.concatenate(p).view(kind) for p, kind in zip(zip(*parts), (
            "i8", "i4", "u1", "u1", "u1", _SPAN)))
    del parts
    out = [spans]
    flat = np.concatenate([text, np.zeros(width + 2 * GRAM, np.uint8)])
    base = np.arange(len(doc)) * width
    gram = _gram_hashes(flat, base + left)
    order = np.argsort(gram)
    runs = _runs(gram[order])
    if not len(runs):
        return spans
    by_doc = doc[order]
    several = np.minimum.reduceat(by_doc, runs) < np.maximum.reduceat(by_doc, runs)
    rows = order[np.repeat(several, np.diff(np.append(runs, len(order))))]

    def report(which: np.ndarray, offset: np.ndarray | int, sizes: np.ndarray) -> None:
        found = np.zeros(len(which), _SPAN)
        found["doc"], found["start"] = doc[which], start[which] + offset
        found["stop"] = found["start"] + sizes
        out.append(found)

    whole = size.astype(np.int64)
    order, runs, later = _merge_equal(
        _content_hashes(flat, base[rows], whole[rows]), gram[rows], doc[rows])
    rows = rows[order]
    report(rows[later], 0, whole[rows[later]])
    # Of equal contexts, those of the first document stand for all.
    ends = np.append(runs[1:], len(rows))
    firsts = np.flatnonzero(~later)
    holder = np.searchsorted(firsts, runs)
    holders = np.searchsorted(firsts, ends) - holder
    lead = rows[firsts[holder]] if len(runs) else rows[:0]
    by_gram = np.argsort(gram[lead], kind="stable")
    lead, holder, holders = lead[by_gram], holder[by_gram], holders[by_gram]
    runs = _runs(gram[lead])
    if len(runs):
        sizes = np.diff(np.append(runs, len(lead)))
        several = np.minimum.reduceat(doc[lead], runs) < np.maximum.reduceat(doc[lead], runs)
        chosen = np.flatnonzero(np.repeat(several, sizes))
        groups = np.repeat(np.arange(len(runs)), sizes)[chosen]
        load = np.cumsum(whole[lead[chosen]] - length + 1) // suffixes
        ready = np.flatnonzero(np.diff(groups, append=-1))  # ends of groups, which stay whole
        at = 0
        for stop, due in zip(ready + 1, np.diff(load[ready], append=-1) != 0):
            if due:
                part = chosen[at:stop]
                context, offset, found = _suffix_repeats(
                    flat, base[lead[part]], whole[lead[part]], doc[lead[part]], length, width)
                context = part[context]
                times = holders[context]
                each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                report(rows[firsts[np.repeat(holder[context], times) + each]],
                       np.repeat(offset, times), np.repeat(found, times))
                at = stop
    return np.concatenate(out)


def _by_group(ids: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each group of documents."""
    group = ((ids.astype(np.uint64) * _ODD[0]) >> np.uint64(33)) % np.uint64(groups)
    order, runs = _grouped(group)
    return ((part, order[a:b]) for part, a, b in runs)


def _documents(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a group of packed documents, sorted."""
    found = []
    for blob in table.column("data").to_pylist():
        ids, sizes, text = _unpack(blob, 3)
        ends = np.cumsum(sizes.view(np.int64)).tolist()
        data = text.tobytes()
        found += zip(ids.view(np.int64).tolist(), (data[a:b] for a, b in zip([0, *ends], ends)))
    found.sort()
    return np.array([i for i, _ in found], np.int64), [t for _, t in found]


def _slices(table: pa.Table, length: int, groups: int) -> Iterator[_Slice]:
    """The documents of a group in slices of about :data:`SLICE_BYTES`."""
    ids, texts = _documents(table)
    bounds = [*_runs(np.cumsum([len(t) for t in texts]) // SLICE_BYTES).tolist(), len(texts)]
    for a, b in zip(bounds, bounds[1:]):
        yield _Slice(ids[a:b], texts[a:b], length, groups)


def _united(spans: np.ndarray) -> np.ndarray:
    """Sorted spans of one document without overlaps or touching ends."""
    spans = spans[np.argsort(spans["start"], kind="stable")]
    reach = np.maximum.accumulate(spans["stop"])
    first = np.concatenate([[True], spans["start"][1:] > reach[:-1]])
    return np.stack([spans["start"][first], reach[np.append(np.flatnonzero(first)[1:] - 1, -1)]], 1)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for every document.

    ``spans`` are the byte ranges covered by a string of ``length`` bytes that
    also starts in a document with a smaller id; ``kept`` is the rest of the
    text, joined. Strings are judged on the texts as given and never cross
    documents. Null texts count as empty; texts shorter than ``length`` stay
    whole; a null id counts as the largest; rows that repeat an id must repeat
    its text and get the same result. An empty table gives an empty result.
    """
    if not GRAM < length <= 56:
        raise ValueError(f"length must be from {GRAM + 1} to 56")
    groups = GROUPS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))

    packed = "part int, origin int, data binary"
    names = pa.schema([("part", pa.int32()), ("origin", pa.int32()), ("data", pa.binary())])

    def table_of(found: list[tuple[int, int, bytes]]) -> pa.Table:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, names)], names)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            yield from table_of([(g, 0, _pack(
                ids[at], np.array([len(texts[i]) for i in at], np.int64),
                np.frombuffer(b"".join(texts[i] for i in at), np.uint8), level=3))
                for g, at in _by_group(ids, groups)]).to_batches()

    def mark(docs_: pa.Table) -> pa.Table:
        own = docs_.column("part")[0].as_py()
        return table_of([(p, own, m) for p, m in _marks(_slices(docs_, length, groups))])

    def match(marks: pa.Table) -> pa.Table:
        own = marks.column("part")[0].as_py()
        bits = _repeated_marks(marks.column("data").to_pylist())
        return table_of([(g, own, b) for g, b in zip(marks.column("origin").to_pylist(), bits)
                         if b is not None])

    def choose(docs_: pa.Table, marks: pa.Table) -> pa.Table:
        repeated = dict(zip(marks.column("origin").to_pylist(), marks.column("data").to_pylist()))
        return table_of([(p, 0, blob) for p, blob in _chosen(
            _slices(docs_, length, groups), repeated, groups)])

    def meet(contexts: pa.Table) -> pa.Table:
        spans = np.unique(_meet(contexts.column("data").to_pylist(), length))
        return table_of([(g, 0, _pack_spans(spans[at]))
                         for g, at in _by_group(spans["doc"], groups)])

    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                        ("kept", pa.binary())])

    def remove(docs_: pa.Table, found: pa.Table) -> pa.Table:
        spans = np.concatenate([np.zeros(0, _SPAN), *map(
            _unpack_spans, found.column("data").to_pylist())])
        spans = spans[np.argsort(spans["doc"], kind="stable")]
        ids, texts = _documents(docs_)
        out = []
        for doc, text, a, b in zip(ids.tolist(), texts, np.searchsorted(spans["doc"], ids, "left"),
                                   np.searchsorted(spans["doc"], ids, "right")):
            cuts = _united(spans[a:b]).tolist() if b > a else []
            edges = [0, *(x for cut in cuts for x in cut), len(text)]
            out.append({"id": None if doc == NO_ID else doc, "n_bytes": len(text),
                        "spans": [{"start": x, "stop": y} for x, y in cuts],
                        "kept": b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2]))})
        return pa.Table.from_pylist(out, result)

    texts = rows.mapInArrow(carry, packed).groupBy("part")
    repeated = texts.applyInArrow(mark, packed).groupBy("part").applyInArrow(match, packed)
    contexts = texts.cogroup(repeated.groupBy("part")).applyInArrow(choose, packed)
    spans = contexts.groupBy("part").applyInArrow(meet, packed)
    return texts.cogroup(spans.groupBy("part")).applyInArrow(
        remove, "id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
