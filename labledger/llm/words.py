"""Word and shingle hashes of whole texts, computed for a batch of texts at once.

Words are maximal runs of characters other than space and the five ASCII
controls from tab to carriage return.  These separators are single bytes in
UTF-8, so a batch's text buffer is cut and hashed with a few numpy passes and
never turned into Python strings.  A word's hash is a polynomial over random
64-bit byte values, taken from prefix sums; equal words have equal hashes in
every task and run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
#: Longest stretch of text hashed at once, which bounds the working arrays.
CHUNK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATES = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_tables: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a batch in reading order; ``doc`` is the text's position in it."""

    hash: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and their offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def _powers(base: int) -> np.ndarray:
    if base not in _tables:
        steps = np.full(CHUNK, base, np.uint64)
        steps[0] = 1
        _tables[base] = np.cumprod(steps)
    return _tables[base]


def _long_word(data: np.ndarray, values: np.ndarray) -> int:
    """Hash of one word of any length, a chunk at a time."""
    total, powers = 0, _powers(_BASE)
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK]
        total += int((values[part] * powers[:len(part)]).sum()) * pow(_BASE, at, 1 << 64)
    return total % (1 << 64)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word of every text; ``lower`` treats A-Z as a-z."""
    data, offsets = text_buffer(texts)
    inside = ~_SEPARATES[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    firsts, lasts = offsets[:-1], offsets[1:] - 1
    firsts, lasts = firsts[firsts < len(data)], lasts[lasts >= 0]
    opens[firsts] = inside[firsts]
    closes[lasts] = inside[lasts]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    out = np.empty(len(start), np.uint64)
    values = _LOWER_VALUES if lower else _VALUES
    powers, inverse = _powers(_BASE), _powers(_INVERSE)
    sums = np.zeros(CHUNK + 1, np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = int(np.searchsorted(end, low + CHUNK, side="right"))
        if j <= i:
            out[i] = _long_word(data[low:end[i]], values)
            i += 1
            continue
        n = end[j - 1] - low
        np.cumsum(values[data[low:end[j - 1]]] * powers[:n], out=sums[1:n + 1])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(mix(out), doc, start, end, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the first word's index."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    total = words.hash[at] if size == 1 else words.hash[at] * np.uint64(_BASE)
    for k in range(1, size):
        total = (total + words.hash[at + k]) * np.uint64(_BASE)
    return mix(total + np.uint64(size)), at


#: Bits of a packed shingle that hold its hash; the rest hold the text's position.
HASH_BITS = 51


def shingle_sets(words: Words, size: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's offset in them.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.  Takes up to ``1 << (64 -
    HASH_BITS)`` texts, so that one sort orders the shingles of all of them.
    """
    if n_docs > 1 << (64 - HASH_BITS):
        raise ValueError("too many texts at once")
    found, at = shingles(words, size)
    doc = words.doc[at]
    for short in range(1, size):
        count = np.bincount(words.doc, minlength=n_docs)
        few, first = shingles(words, short)
        whole = count[words.doc[first]] == short
        found = np.concatenate([found, few[whole]])
        doc = np.concatenate([doc, words.doc[first][whole]])
    packed = (doc.astype(np.uint64) << np.uint64(HASH_BITS)) | (found >> np.uint64(64 - HASH_BITS))
    packed.sort()
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    bounds = np.searchsorted(packed, np.arange(n_docs + 1, dtype=np.uint64) << np.uint64(HASH_BITS)) \
        if n_docs < 1 << (64 - HASH_BITS) else np.append(np.searchsorted(
            packed, np.arange(n_docs, dtype=np.uint64) << np.uint64(HASH_BITS)), len(packed))
    return packed & np.uint64((1 << HASH_BITS) - 1), bounds


def slices(texts: pa.Array, most_docs: int = 4096, most_bytes: int = 8 << 20):
    """Cut a batch into (first, last) runs of limited texts and bytes; a longer text stands alone."""
    _, offsets = text_buffer(texts)
    i, n = 0, len(texts)
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + most_bytes, side="right")) - 1
        j = min(max(j, i + 1), i + most_docs, n)
        yield i, j
        i = j
