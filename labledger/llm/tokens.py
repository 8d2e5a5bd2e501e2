"""Token-id files: one flat id array with compressed document boundaries.

A file holds the ids of a run of documents, then the documents' ends in the
id array and their ids, both as Elias-Fano sequences.  Such a sequence takes
about two bits more per entry than the logarithm of the mean gap, and its
select samples find any entry without unpacking the others, so no table of
64-bit offsets is stored or loaded.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labledger.llm.files import create_file, open_file, reading_tasks
from labledger.llm.words import slices, split_words
from labledger.session import materialize

MAGIC = b"TOKIDS01"
#: Magic, documents, ids, bytes of an id, documents without a doc id, least doc id, sizes of both sequences.
FOOTER = "<8s7q"
#: One of so many entries has its place in the high bits stored.
SAMPLE = 256
#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 2_000_000
#: New words encoded at once.
RUN = 500
#: Ids read at once.
READ_IDS = 4 << 20


class EliasFano:
    """An ascending sequence of non-negative integers with constant-time access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def build(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        bits = max(0, int((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        low = ((values[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.ravel()), np.packbits(high), ones[::SAMPLE].astype(np.int64))

    def _lows(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[begin // 8:(end + 7) // 8])[begin % 8:][:end - begin]
        places = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ places

    def select(self, first: int, last: int) -> np.ndarray:
        """Entries ``first`` to ``last`` (exclusive), unpacking only their stretch."""
        if last <= first:
            return np.zeros(0, np.int64)
        sample, stop = first // SAMPLE, (last - 1) // SAMPLE + 1
        begin = int(self.samples[sample])
        end = int(self.samples[stop]) if stop < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[begin // 8:(end + 7) // 8])
        bits[:begin % 8] = 0
        skip = first - sample * SAMPLE
        ones = np.flatnonzero(bits)[skip:skip + last - first] + begin // 8 * 8
        return ((ones - np.arange(first, last)) << self.low_bits) | self._lows(first, last)

    def to_bytes(self) -> bytes:
        parts = (self.low, self.high, self.samples.astype("<u4" if len(self.high) < 1 << 29 else "<u8"))
        return struct.pack("<5q", self.count, self.low_bits, len(self.low), len(self.high),
                           parts[2].itemsize) + b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, raw: bytes) -> "EliasFano":
        count, bits, low, high, width = struct.unpack_from("<5q", raw)
        at = struct.calcsize("<5q")
        return cls(count, bits, np.frombuffer(raw, np.uint8, low, at),
                   np.frombuffer(raw, np.uint8, high, at + low),
                   np.frombuffer(raw, f"<u{width}", -1, at + low + high).astype(np.int64))


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space.

    Each distinct word is encoded once and its ids are remembered; the ids of a
    text are those of its words in order.  What is remembered lies in a few
    flat arrays, about 20 bytes a word.  A tokenizer that lower-cases its input
    gets one entry for all spellings of a word in A-Z and a-z, except for words
    with the text of an added token, whose case may count.
    """

    def __init__(self, path: str):
        # Spark runs a worker per core; threads within one only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.mark = self._ids("\x01")
        self.lower = bool(np.array_equal(self._ids(ascii_uppercase), self._ids(ascii_lowercase)))
        added = {x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values() if x.content}
        self.added = re.compile(b"|".join(map(re.escape, sorted(added)))) if added else None
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.width)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.width)

    def _run(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of words, told apart by a marker word between them, and each word's number of ids."""
        if len(self.mark) == 1 and not any(b"\x01" in word for word in words):
            ids = self._ids(b" \x01 ".join(words).decode())
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(words) - 1:
                return np.delete(ids, marks), np.diff(marks, prepend=-1, append=len(ids)) - 1
        single = [self._ids(word.decode()) for word in words]
        return np.concatenate(single), np.array([len(ids) for ids in single])

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        runs = [self._run(words[i:i + RUN]) for i in range(0, len(words), RUN)]
        sizes = np.concatenate([self.sizes, *[run[1] for run in runs]]).astype(np.int32)
        self.ids = np.concatenate([self.ids, *[run[0] for run in runs]])
        new = sizes[len(self.keys):]
        starts = np.append(self.starts, len(self.ids) - new.sum() + np.cumsum(new) - new)
        keys = np.append(self.keys, keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.sizes = keys[order], starts[order], sizes[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        words = split_words(texts, lower=self.lower)
        if self.lower and self.added:
            places = [x.start() for x in self.added.finditer(words.data.tobytes().lower())]
            if places:
                special = np.searchsorted(words.start, places, side="right") - 1
                words.hash[special] = split_words(texts, lower=False).hash[special]
        unique, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(unique, self.keys, assume_unique=True)
        if new.any():
            raw = words.data.tobytes()
            self._learn(unique[new], [raw[a:b] for a, b in zip(words.start[first[new]].tolist(),
                                                               words.end[first[new]].tolist())])
        at = np.searchsorted(self.keys, unique)[place]
        each = self.sizes[at].astype(np.int64)
        ends = np.cumsum(each)
        total = int(ends[-1]) if len(ends) else 0
        take = np.repeat(self.starts[at] - (ends - each), each) + np.arange(total)
        return self.ids[take], np.bincount(words.doc, each, len(texts)).astype(np.int64)


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, which keeps what it has learned."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


_MANIFEST = pa.schema([("part", pa.int64()), ("path", pa.string()), ("docs", pa.int64()), ("ids", pa.int64())])


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        path = out = None
        sizes, doc_ids, nulls = [], [], 0
        for batch in batches:
            texts = batch.column("text")
            nulls += batch.column("id").null_count
            doc_ids.append(batch.column("id").drop_null().to_numpy(zero_copy_only=False))
            for i, j in slices(texts, most_bytes=4 << 20):
                if out is None:
                    path, out = create_file(folder, ".ids")
                ids, counts = encoder.encode(texts.slice(i, j - i))
                with_end = np.insert(ids, np.cumsum(counts), end_id)
                out.write(with_end.tobytes())
                sizes.append(counts + 1)
        if out is None:
            return
        ends, known = np.cumsum(np.concatenate(sizes)), np.concatenate(doc_ids)
        least = int(known[0]) if len(known) else 0
        places = EliasFano.build(ends).to_bytes()
        # Differences wrap around as unsigned numbers, so the whole range of ids fits.
        names = EliasFano.build(known - least).to_bytes()
        out.write(places + names + struct.pack(
            FOOTER, MAGIC, len(ends), int(ends[-1]), encoder.width.itemsize, nulls, least,
            len(places), len(names)))
        out.close()
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "path": path,
                                           "docs": len(ends), "ids": int(ends[-1])}], schema=_MANIFEST)

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and write their ids in ascending document order.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Rows without a document id come first, rows with equal ids follow each
    other by text.  Returns one row per file: ``part`` (order of the files),
    ``path``, ``docs``, ``ids`` and ``start``, the ids in all files before it.
    Other columns are ignored.  No documents give no files.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = materialize(ordered.mapInArrow(_writer(folder, tokenizer_file, end_id),
                                           "part long, path string, docs long, ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self.source = open_file(path)
        footer = struct.calcsize(FOOTER)
        magic, self.docs, self.ids, self.width, self.nulls, self.least, places, names = struct.unpack(
            FOOTER, self.source.read_at(footer, self.source.size() - footer))
        if magic != MAGIC:
            raise ValueError(f"{path} holds no token ids")
        at = self.ids * self.width
        self.ends = EliasFano.from_bytes(self.source.read_at(places, at))
        self.names = EliasFano.from_bytes(self.source.read_at(names, at + places))

    def read(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents from ``first`` to before ``last``, and their bounds in the file."""
        bounds = self.ends.select(max(first - 1, 0), last)
        bounds = bounds if first else np.append(0, bounds)
        raw = self.source.read_at(int(bounds[-1] - bounds[0]) * self.width, int(bounds[0]) * self.width)
        return np.frombuffer(raw, f"<u{self.width}"), bounds

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        known = self.names.select(max(first - self.nulls, 0), max(last - self.nulls, 0)) + self.least
        return [None] * (last - first - len(known)) + known.tolist()


_DOCS = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file, at = TokenFile(path), 0
            step = max(1, READ_IDS * file.docs // max(file.ids, 1))
            while at < file.docs:
                last = min(at + step, file.docs)
                ids, bounds = file.read(at, last)
                raw, own = ids.astype("<u4").tobytes(), (bounds - bounds[0]) * 4
                yield pa.record_batch([pa.array(file.doc_ids(at, last), pa.int64()),
                                       pa.array(bounds[:-1] + start, pa.int64()),
                                       pa.array([raw[a:b] for a, b in zip(own[:-1], own[1:])], pa.binary())],
                                      schema=_DOCS)
                at = last


def read_token_files(files: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  Files are dealt to as many tasks
    as their size asks for.
    """
    tasks = reading_tasks(files.sparkSession, 4 * (files.agg(F.sum("ids")).first()[0] or 0))
    return (files.select("path", "start", "part").repartitionByRange(tasks, "part").select("path", "start")
            .mapInArrow(_read, "id long, start long, ids binary"))
