"""Text quality by supervised subword embeddings.

Every word and every run of a few characters has a learned vector, found by
its hash, and so has the mark put after a word that was just used.  A document
is the mean of its vectors, and a softmax over that gives its quality.  Training is stochastic gradient descent on a bounded sample of
labelled texts.  For scoring, the output layer is folded into the vectors:
each feature becomes one number and a document's score needs only their mean,
so whole texts are scored about as fast as they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labledger.llm.words import slices, split_words, text_buffer

#: Vectors, their length, and the bytes of text in character runs.
BUCKETS, SIZE, RUNS = 1 << 17, 16, (3, 4)
#: A word is marked as used again if it was among so many words before.
BACK = 4
#: Neutral features that every text has besides its own, so that a few words decide little.
NEUTRAL = 30
#: Labelled texts used for training at most, by hash of their ids.
SAMPLE = 4000
EPOCHS, RATE = 12, 0.5
#: Score from which a text counts as good.
GOOD = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of all words and character runs of each text, and the text each belongs to.

    Case matters.  Runs of characters include white space but stay in their text.
    """
    words = split_words(texts, lower=False)
    data = words.data.astype(np.uint32) + np.uint32(1)
    lengths = np.diff(text_buffer(texts)[1])
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    found, owners = [(words.hash % np.uint64(BUCKETS)).astype(np.int32)], [words.doc.astype(np.int32)]
    for back in range(1, BACK + 1):
        again = np.flatnonzero((words.hash[back:] == words.hash[:-back]) & (words.doc[back:] == words.doc[:-back]))
        found.append(np.full(len(again), back, np.int32))
        owners.append(words.doc[again].astype(np.int32))
    for size in RUNS:
        n = len(data) - size + 1
        if n <= 0:
            continue
        total = np.full(n, size, np.uint32)
        for k in range(size):
            total = (total ^ data[k:k + n]) * np.uint32(16777619)
        total ^= total >> np.uint32(15)
        inside = doc[:n] == doc[size - 1:]
        found.append((total % np.uint32(BUCKETS)).astype(np.int32)[inside])
        owners.append(doc[:n][inside])
    return np.concatenate(found), np.concatenate(owners)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features with their shares."""
    for batch in batches:
        for i, j in slices(batch.column("text"), most_bytes=2 << 20):
            found, owner = features(batch.column("text").slice(i, j - i))
            keys, counts = np.unique(owner.astype(np.int64) * BUCKETS + found, return_counts=True)
            bounds = np.searchsorted(keys, np.arange(j - i + 1) * BUCKETS)
            feature = (keys % BUCKETS).astype(np.int32)
            yield pa.record_batch(
                [batch.column("id").slice(i, j - i), batch.column("label").slice(i, j - i),
                 pa.array([feature[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                 pa.array([(counts[a:b] / (counts[a:b].sum() + NEUTRAL)).astype(np.float32).tobytes()
                           for a, b in zip(bounds, bounds[1:])], pa.binary())],
                names=["id", "label", "features", "shares"])


def train(labels: list[int], bags: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Fit vectors and output layer; returns each feature's number and the constant of the log-odds of label 1."""
    random = np.random.default_rng(5)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    output, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(bags)):
            rate = RATE * (1 - step / steps)
            step += 1
            feature, share = bags[i]
            mean = share @ vectors[feature]
            scores = mean @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= rate * error
            # A mean over many features gives each a small part; undo that, as if each were seen alone.
            vectors[feature] -= rate * np.minimum(share * len(share), 20)[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = SAMPLE,
        id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """Train on up to ``sample`` labelled documents.

    Those with the smallest hashes of their ids are taken, the same on every
    run.  Ids, labels and texts that are null are left out; a document labelled
    twice counts with each label.  With no or one kind of label the model gives
    every text the same score.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The labels number at most ``sample``, so they fit on every executor.
    held = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    kind = held.schema["id"].dataType.simpleString()
    rows = held.mapInArrow(_bags, f"id {kind}, label int, features binary, shares binary").collect()
    rows.sort(key=lambda r: (r.id, r.label, bytes(r.features)))
    if len({r.label for r in rows}) < 2:
        return np.zeros(BUCKETS, np.float32), 4.0 * (rows[0].label * 2 - 1) if rows else 0.0
    return train([r.label for r in rows], [(np.frombuffer(r.features, np.int32), np.frombuffer(r.shares, np.float32))
                                           for r in rows])


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = []
        for i, j in slices(batch.column("_text"), most_bytes=2 << 20):
            found, owner = features(batch.column("_text").slice(i, j - i))
            total = np.bincount(owner, weights[found], j - i)
            odds = total / (np.bincount(owner, minlength=j - i) + NEUTRAL) + bias
            scores.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        kept = batch.drop_columns(["_text"])
        yield pa.record_batch([*kept.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                              names=[*kept.schema.names, "score"])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], keep: list[str | Column] | None = None,
                  text_col: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every row, with ``score``: how likely its text is good.

    A null or empty text scores what the model gives to no text at all.  An
    input column named ``score`` is replaced.
    """
    columns = keep if keep is not None else [c for c in docs.columns if c != "score"]
    rows = docs.select(*columns, F.col(text_col).cast("string").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(partial(_score, weights=model[0], bias=model[1]), f"{schema}, score double")
