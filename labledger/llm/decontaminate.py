"""Benchmark passages inside documents, by SimHash of item-sized windows.

A window as long as a benchmark item slides over each document.  Its SimHash
is looked up among the items' by multi-index Hamming search: fingerprints
within the radius must nearly agree on one of their blocks, so the blocks'
tables name every item within it.  Each such pair is then compared exactly,
by weighted shingles.

A shingle that repeats votes with its full count and can flip many bits at
once.  Pairs in which one does are therefore found without fingerprints: all
windows that hold enough of the item's shingles are compared exactly.

Windows without a single shingle of the benchmark can't be similar to any
item and aren't fingerprinted, which leaves little but real leaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.words import Words, shingles, slices, split_words

#: Words of a shingle.
SHINGLE = 5
#: Bits in which fingerprints may differ.  Pairs of similarity 0.8 without repeated shingles differ
#: in 10 on average, and in more than this about once in 100,000.
RADIUS = 22
#: Bytes of a fingerprint are its blocks.
BLOCKS = 8
#: Benchmark text matched in one pass over the documents.
PASS_BYTES = 32 << 20
#: Shingles compared at once.
COMPARED = 1 << 20

_BITS = np.arange(64, dtype=np.uint64)


def _votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' votes for each bit."""
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=sums[1:])
    return sums


def _fingerprints(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """SimHash bytes of the shingle runs from ``first`` to before ``last``."""
    return np.packbits(sums[last] - sums[first] > 0, axis=1)


class Items:
    """The benchmark's shingles, fingerprints and the tables of their blocks."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = split_words(pa.array(texts, pa.string()))
        self.hashes, at = shingles(words, SHINGLE)
        owner = words.doc[at]
        self.ids = ids
        self.count = np.bincount(owner, minlength=len(ids))
        self.first = np.cumsum(self.count) - self.count
        order = np.lexsort((owner, self.hashes))
        known, owner = self.hashes[order], owner[order]
        again = np.concatenate([[False], (known[1:] == known[:-1]) & (owner[1:] == owner[:-1])])[:len(known)]
        self.known, self.owner = known[~again], owner[~again]
        self.repeats = np.bincount(owner[again], minlength=len(ids)) > 0
        # Items too short for a shingle, by their number of words: hashes of the whole items, and the items.
        self.short, n_words = {}, np.bincount(words.doc, minlength=len(ids))
        for n in np.unique(n_words[(n_words > 0) & (n_words < SHINGLE)]).tolist():
            found, at = shingles(words, n)
            whole = np.flatnonzero(n_words[words.doc[at]] == n)
            whole = whole[np.argsort(found[whole], kind="stable")]
            self.short[n] = found[whole], words.doc[at[whole]]
        self.prints = _fingerprints(_votes(self.hashes), self.first, self.first + self.count)
        whole = np.flatnonzero(self.count)
        near = RADIUS // BLOCKS
        masks = np.array([sum(1 << b for b in bits) for n in range(near + 1)
                          for bits in combinations(range(8), n)], np.uint8)
        self.tables = []
        for block in range(BLOCKS):
            values = (self.prints[whole, block][:, None] ^ masks).ravel()
            order = np.argsort(values, kind="stable")
            self.tables.append((np.repeat(whole, len(masks))[order],
                                np.searchsorted(values[order], np.arange(257))))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (fingerprint, item) pairs that differ in at most RADIUS bits."""
        pairs = []
        for block, (items, bounds) in enumerate(self.tables):
            begin, end = bounds[prints[:, block]], bounds[prints[:, block].astype(int) + 1]
            window, item = _ranges(begin, end)
            pairs.append(window * len(self.ids) + items[item])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        near = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) <= RADIUS
        return window[near], item[near]


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each begin to before its end, with the range's place."""
    sizes = end - begin
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - begin, sizes)


def _similarity(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, items: Items,
                item: np.ndarray) -> np.ndarray:
    """Shared over joint shingles of windows and items, each shingle weighing its occurrences."""
    sides = []
    for begin, end, source in ((first, last, hashes), (items.first[item], items.first[item] + items.count[item],
                                                       items.hashes)):
        pair, at = _ranges(begin, end)
        sides.append(_weights(pair, source[at]))
    (keys_a, weight_a), (keys_b, weight_b) = sides
    at = np.minimum(np.searchsorted(keys_b, keys_a), max(len(keys_b) - 1, 0))
    equal = keys_b[at] == keys_a
    shared = np.bincount((keys_a[equal] >> np.uint64(44)).astype(np.int64),
                         np.minimum(weight_a[equal], weight_b[at[equal]]), len(item))
    return shared / (last - first + items.count[item] - shared)


def _weights(pair: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique((pair.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)


def _next_equal(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each place, where the first shingle lies that repeats one from there on in its text."""
    order = np.lexsort((hashes, doc))
    a, b = order[:-1], order[1:]
    same = (hashes[a] == hashes[b]) & (doc[a] == doc[b])
    after = np.full(len(hashes), len(hashes))
    after[a[same]] = b[same]
    return np.minimum.accumulate(after[::-1])[::-1]


def _repeating(hashes: np.ndarray, doc: np.ndarray, begin: np.ndarray, end: np.ndarray, hit: np.ndarray,
               item: np.ndarray, items: Items, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (first, last, item) that can be similar to an item, where one of both repeats a shingle.

    Similar ones share at least ``need`` shingles, so ``need`` hits in a row lie within the window.
    """
    order = np.lexsort((hit, item))
    hit, item = hit[order], item[order]
    size = np.minimum(items.count[item], end[hit] - begin[hit])
    need = np.maximum(np.ceil(least * (size + items.count[item]) / (1 + least) - 1e-6).astype(np.int64), 1)
    final = np.arange(len(hit)) + need - 1
    rows = np.flatnonzero(final < len(hit))
    final = final[rows]
    rows, final = (x[(item[final] == item[rows]) & (doc[hit[final]] == doc[hit[rows]])] for x in (rows, final))
    item, size = item[rows], size[rows]
    low = np.maximum(hit[final] - size + 1, begin[hit[rows]])
    high = np.minimum(hit[rows], end[hit[rows]] - size)
    # Both ascend within a text and item; what the run before has isn't taken again.
    same = (item[1:] == item[:-1]) & (doc[low[1:]] == doc[low[:-1]])
    low[1:] = np.where(same, np.maximum(low[1:], high[:-1] + 1), low[1:])
    run, first = _ranges(low, np.maximum(high + 1, low))
    last, item = first + size[run], item[run]
    keep = items.repeats[item]
    if len(first) and not keep.all():
        keep = keep | (_next_equal(hashes, doc)[first] < last)
    return first[keep], last[keep], item[keep]


def _short_items(words: Words, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Where texts hold all words of an item that is too short for a shingle, as ``_search`` returns it."""
    offset = np.searchsorted(words.doc, words.doc)
    for n, (known, item) in items.short.items():
        hashes, at = shingles(words, n)
        hit, place = _ranges(np.searchsorted(known, hashes, side="left"), np.searchsorted(known, hashes, side="right"))
        at = at[hit]
        yield words.doc[at], item[place], np.ones(len(at)), at - offset[at], np.full(len(at), n)


def _search(texts: pa.Array, items: Items, least: float) -> tuple[np.ndarray, ...]:
    """Best window of each (text, item) pair found: text, item, similarity, first word, words."""
    words = split_words(texts)
    hashes, at = shingles(words, SHINGLE)
    if not len(items.known):
        hashes, at = hashes[:0], at[:0]
    doc = words.doc[at]
    found = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
    leaky = np.unique(doc[items.known[found] == hashes])
    # Only texts that share a shingle with the benchmark go on.
    rows = np.flatnonzero(np.isin(doc, leaky))
    hashes, doc = hashes[rows], doc[rows]
    begin = np.searchsorted(doc, doc, side="left")
    end = np.searchsorted(doc, doc, side="right")
    hit, place = _ranges(np.searchsorted(items.known, hashes, side="left"),
                         np.searchsorted(items.known, hashes, side="right"))
    sizes = items.count[items.owner[place]]
    sums, out = _votes(hashes), list(_short_items(words, items)) if items.short else []

    def compare(first: np.ndarray, last: np.ndarray, item: np.ndarray) -> None:
        step = max(1, COMPARED // int(items.count[item].max(initial=1)))
        for k in range(0, len(item), step):
            a, b, t = first[k:k + step], last[k:k + step], item[k:k + step]
            alike = _similarity(hashes, a, b, items, t)
            good = alike >= least
            a, b = a[good], b[good]
            out.append((doc[a], t[good], alike[good], a - begin[a], b - a + SHINGLE - 1))

    compare(*_repeating(hashes, doc, begin, end, hit, items.owner[place], items, least))
    for size in np.unique(sizes):
        hits = np.unique(hit[sizes == size])
        # Windows of this size that hold a hit; a shorter text is one window.
        low = np.maximum(hits - size + 1, begin[hits])
        high = np.maximum(np.minimum(hits, end[hits] - size), begin[hits])
        starts = np.unique(_ranges(np.minimum(low, high), high + 1)[1])
        stops = np.minimum(starts + size, end[starts])
        step = max(1, COMPARED // int(size))
        for i in range(0, len(starts), step):
            a, b = starts[i:i + step], stops[i:i + step]
            window, item = items.within_radius(_fingerprints(sums, a, b))
            same = items.count[item] == size
            compare(a[window[same]], b[window[same]], item[same])
    if not out:
        return tuple(np.zeros(0, int) for _ in range(5))
    text, item, alike, first, count = (np.concatenate(x) for x in zip(*out))
    order = np.lexsort((first, -alike, item, text))
    text, item = text[order], item[order]
    best = np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])]) if len(text) else order > 0
    return text[best], item[best], alike[order][best], first[order][best], count[order][best]


def _match(batches: Iterator[pa.RecordBatch], items: Items, least: float) -> Iterator[pa.RecordBatch]:
    item_ids = pa.array(items.ids)
    for batch in batches:
        texts = batch.column("text")
        for i, j in slices(texts):
            text, item, alike, first, count = _search(texts.slice(i, j - i), items, least)
            if len(text):
                yield pa.record_batch([batch.column("id").take(pa.array(text + i)), item_ids.take(pa.array(item)),
                                       pa.array(alike), pa.array(first), pa.array(count)],
                                      names=["id", "item_id", "similarity", "first_word", "n_words"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id, item_id, similarity, first_word, n_words``: a row per document and item it holds.

    A document holds an item when a window of the item's length, or the whole
    document if that is shorter, has at least ``similarity`` with it: shared
    over joint runs of five words, with repeats counted.  The most similar
    window is returned, the first of equals.  Words lie between ASCII white
    space, A-Z are lower-cased.  Null or empty texts hold nothing.  An item of
    fewer than five words is held where all its words stand in a row, which
    ordinary text may do by chance; ``n_words`` tells such rows.  Equal items
    are all reported.  Other columns are ignored.

    Documents are only read; the benchmark goes to every task, in passes of a
    bounded size if it is large.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    kinds = [x.schema["id"].dataType.simpleString() for x in (rows, items)]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words long"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    out = spark.createDataFrame([], schema)
    for part in range(passes):
        held = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == part).collect()
        index = Items([x.id for x in held], [x.text for x in held])
        if len(index.known) or index.short:
            out = out.unionByName(rows.mapInArrow(partial(_match, items=index, least=similarity), schema))
    return out
