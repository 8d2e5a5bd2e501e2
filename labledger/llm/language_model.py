"""Log-probabilities of texts under an n-gram model of the corpus itself.

The model is a weighted automaton.  Its states are the word sequences seen in
training, shorter than the model's order; a state has an arc for every word
seen after it, and a failure arc to the state that forgets its oldest word.
One pass from left to right carries the state: each word takes its arc, or
pays failure arcs until a state has one.

The automaton grows with the corpus, so no task holds it whole.  Texts are
packed into blocks; each block asks for the counts of the sequences it holds,
builds its own slice of the automaton from them, and reads its texts through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.llm.words import mix, slices, split_words
from labledger.session import materialize

#: Text of a block, and texts in it.
BLOCK_BYTES, BLOCK_DOCS = 4 << 20, 20_000
#: Blocks whose n-grams would fill one range of keys.
RANGE_BLOCKS = 2
#: Low key bits without hash in n-grams of several words, which make most of what is moved.  The
#: 56 others confuse one in 7,000 unseen n-grams with a seen one among ten trillion.
SPARE_BITS = 8
#: Tokens read at a time, as Python numbers.
STEP = 1 << 16
#: Added to each word's count.
ADDED = 0.1
#: Weight of the shorter context, in observations of the longer one.
PRIOR = 8.0
#: Stands before and after every text.
END = np.uint64(0x5DEECE66D1234567)


def squeeze(values: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers in few bytes: equal bytes of all values side by side, ``rising`` ones as their steps."""
    if rising:
        values = np.diff(values, prepend=np.uint64(0))
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def expand(packed: bytes, rising: bool = False) -> np.ndarray:
    """The numbers given to ``squeeze``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if rising else values


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for i, j in slices(batch.column("text"), BLOCK_DOCS, BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            part = pa.Table.from_batches([batch.slice(i, j - i)]).combine_chunks()
            with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                writer.write_table(part)
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["texts"])


class Sequences:
    """Every n-gram that ends at each token of a block, as places in one sorted key list.

    A token is a word or a text's end.  The two lowest bits of a key hold its
    n-gram's length.  An n-gram reaches back at most to the end mark before its text.
    """

    def __init__(self, packed: bytes, order: int):
        self.docs = pa.ipc.open_stream(packed, options=pa.ipc.IpcReadOptions(use_threads=False)) \
            .read_all().combine_chunks()
        n = self.docs.num_rows
        words = split_words(self.docs.column("text"))
        counts = np.bincount(words.doc, minlength=n)
        tokens = np.concatenate([[END], np.insert(words.hash, np.cumsum(counts), END)])
        self.sizes = counts + 1
        self.doc = np.repeat(np.arange(n), self.sizes)
        within = np.arange(len(self.doc)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        del words
        keys, self.holds = [], []
        for size in range(1, order + 1):
            total = np.zeros(len(self.doc), np.uint64)
            for back in range(size - 1, -1, -1):
                total = mix(total + np.roll(tokens, back)[1:])
            self.holds.append(within >= size - 2)
            spare = SPARE_BITS if size > 1 else 2
            keys.append(((total >> np.uint64(spare) << np.uint64(spare)) | np.uint64(size))[self.holds[-1]])
        del total, tokens, within
        # Lengths share no keys, so each is sorted alone.
        kinds = []
        for size in range(order):
            found, place = np.unique(keys[size], return_inverse=True)
            keys[size] = None
            kinds.append((found, place.astype(np.int32)))
        self.keys = np.concatenate([found for found, _ in kinds])
        rank = np.empty(len(self.keys), np.int32)
        by_key = np.argsort(self.keys, kind="stable")
        rank[by_key] = np.arange(len(rank), dtype=np.int32)
        self.keys = self.keys[by_key]
        starts = np.cumsum([0, *[len(found) for found, _ in kinds]])
        self.place = [rank[start:][place] for start, (_, place) in zip(starts, kinds)]

    def training_counts(self) -> np.ndarray:
        learns = self.docs.column("train").to_numpy()[self.doc]
        counts = np.zeros(len(self.keys), np.uint32)
        for place, holds in zip(self.place, self.holds):
            counts += np.bincount(place[learns[holds]], minlength=len(counts)).astype(np.uint32)
        return counts

    def spread(self, per_key: np.ndarray) -> list[np.ndarray]:
        """Values of the n-grams ending at each token, by length; 0 where there is none."""
        out = []
        for place, holds in zip(self.place, self.holds):
            values = np.zeros(len(holds), per_key.dtype)
            values[holds] = per_key[place]
            out.append(values)
        return out


def _count(batches: Iterator[pa.RecordBatch], order: int, shift: int) -> Iterator[pa.RecordBatch]:
    """Each block's n-grams with their training counts, cut into ranges of keys."""
    for batch in batches:
        for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
            found = Sequences(texts.as_py(), order)
            counts = found.training_counts()
            ranges = (found.keys >> np.uint64(shift)).astype(np.int64) if shift < 64 else np.zeros(len(counts), np.int64)
            cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
            ends = np.append(cuts[1:], len(counts))
            yield pa.record_batch([pa.array(np.full(len(cuts), block)), pa.array(ranges[cuts]),
                                   pa.array([squeeze(found.keys[a:b], True) for a, b in zip(cuts, ends)], pa.binary()),
                                   pa.array([squeeze(counts[a:b]) for a, b in zip(cuts, ends)], pa.binary())],
                                  names=["block", "range", "keys", "counts"])
            del found, counts, ranges


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corpus counts for each range of keys, returned to every block that asked."""
    for batch in batches:
        for number, asked in zip(batch.column("range").to_pylist(), batch.column("asked")):
            asked = asked.as_py()
            parts = [expand(x["keys"], True) for x in asked]
            sizes, keys = np.array([len(x) for x in parts]), np.concatenate(parts)
            counts = np.concatenate([expand(x["counts"]) for x in asked])
            del parts
            unique, place = np.unique(keys, return_inverse=True)
            totals = np.bincount(place, counts, len(unique)).astype(np.uint64)
            single = (unique & np.uint64(3)) == 1
            each = totals[place]
            ends = np.cumsum(sizes)
            first = np.arange(len(asked)) == 0
            yield pa.record_batch(
                [pa.array([x["block"] for x in asked]), pa.array(np.full(len(asked), number)),
                 pa.array([squeeze(each[a:b]) for a, b in zip(ends - sizes, ends)], pa.binary()),
                 pa.array(np.where(first, int(totals[single].sum()), 0)),
                 pa.array(np.where(first, int((totals[single] > 0).sum()), 0))],
                names=["block", "range", "totals", "tokens", "vocabulary"])
            del asked, keys, counts, unique, place, totals, each


class Automaton:
    """The part of the model that one block's texts can reach.

    ``counts[n - 1]`` holds the corpus count of the n-gram ending at each
    token, ``holds[n - 1]`` whether one lies within the token's text.
    ``arcs[d]`` has each token's weight from the state of ``d`` words before
    it (0: no such arc), ``failures[d]`` what leaving that state costs; both
    are log10 probabilities.  A state not seen in training costs nothing.
    """

    def __init__(self, counts: list[np.ndarray], holds: list[np.ndarray], tokens: int, vocabulary: int):
        self.known = counts[0] > 0
        chance = (counts[0] + ADDED) / (tokens + ADDED * (vocabulary + 1))
        self.arcs, self.failures = [np.log10(chance)], [np.zeros(len(chance))]
        for shorter, longer, within in zip(counts, counts[1:], holds[1:]):
            # The first token follows an end mark, as the last token of the block is one.
            state = np.where(within, np.roll(shorter, 1), 0)
            chance = (longer + PRIOR * chance) / (state + PRIOR)
            self.arcs.append(np.where(longer > 0, np.log10(chance), 0))
            self.failures.append(np.log10(PRIOR / (state + PRIOR)))

    def read(self) -> np.ndarray:
        """Log10 probability of each token, in one pass that carries the state's length."""
        out, longest = np.empty(len(self.known)), len(self.arcs) - 1
        state = longest
        for at in range(0, len(out), STEP):
            part = slice(at, at + STEP)
            arcs, failures = (zip(*[x[part].tolist() for x in side]) for side in (self.arcs, self.failures))
            scores = []
            for arc, failure, known in zip(arcs, failures, self.known[part].tolist()):
                score = 0.0
                while state and not arc[state]:
                    score += failure[state]
                    state -= 1
                scores.append(score + arc[state])
                if known and state < longest:
                    state += 1
            out[part] = scores
        return out


def _score(batches: Iterator[pa.RecordBatch], order: int, tokens: int, vocabulary: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One block at a time is unpacked, however many a batch holds.
        for texts, parts in zip(batch.column("texts"), batch.column("parts")):
            found = Sequences(texts.as_py(), order)
            parts = sorted(parts.as_py(), key=lambda x: x["range"])
            totals = np.concatenate([expand(x["totals"]) for x in parts]).astype(np.float64)
            del parts
            counts = found.spread(totals)
            del totals
            model = Automaton(counts, found.holds, tokens, vocabulary)
            base, full = model.arcs[0], model.read()
            n = found.docs.num_rows
            yield pa.record_batch(
                [found.docs.column("id").combine_chunks(), found.docs.column("train").combine_chunks(),
                 pa.array(found.sizes.astype(np.int64)),
                 pa.array(np.bincount(found.doc, counts[0] > 0, n).astype(np.int64)),
                 pa.array(np.bincount(found.doc, base, n)), pa.array(np.bincount(found.doc, full, n))],
                names=["id", "train", "n_tokens", "n_known", "base_score", "score"])
            del found, counts, model, base, full


def score_texts(docs: DataFrame, train: Column, order: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, train, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from all rows where ``train`` holds (null: it doesn't) and
    scores all rows, whole.  Tokens are the words between ASCII white space,
    A-Z lower-cased, then one end; a null text is its end alone.  ``n_known``
    counts tokens seen in training, ``train_tokens`` all training tokens.
    ``base_score`` and ``score`` are log10 probabilities of the whole text, by
    single tokens and by n-grams of up to ``order`` (at most 3) tokens.  Other
    columns are ignored.

    Counts move between tasks as packed arrays: once from the blocks to the
    ranges of keys that sum them, once back.  A frequent n-gram is sent once
    per block, and no range grows with the corpus.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    blocks = materialize(rows.mapInArrow(_pack, "texts binary")
                         .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    # Ranges grow in number with the blocks, not in size.
    bits = (blocks.count() // RANGE_BLOCKS).bit_length()
    asked = blocks.select("block", "texts").mapInArrow(
        partial(_count, order=order, shift=64 - bits), "block long, range long, keys binary, counts binary")
    ranges = asked.groupBy("range").agg(F.collect_list(F.struct("block", "keys", "counts")).alias("asked"))
    totals = materialize(ranges.mapInArrow(
        _total, "block long, range long, totals binary, tokens long, vocabulary long"), "automaton")
    seen = totals.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    parts = totals.groupBy("block").agg(F.collect_list(F.struct("range", "totals")).alias("parts"))
    kind = rows.schema["id"].dataType.simpleString()
    return (blocks.join(parts, "block").select("texts", "parts").mapInArrow(
        partial(_score, order=order, tokens=seen[0] or 0, vocabulary=seen[1] or 0),
        f"id {kind}, train boolean, n_tokens long, n_known long, base_score double, score double")
        .withColumn("train_tokens", F.lit(seen[0] or 0).cast("long")))
