"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Signatures are cut into bands, and documents that agree on a whole band are
candidates.  Candidates' signatures are then compared a batch at a time.
After each batch the agreement so far gives a posterior distribution of the
pair's similarity, and the pair is dropped once it is practically certain to
lie below the threshold.  What survives is compared exactly, on whole texts.

Large groups of copies aren't expanded into pairs.  Equal shingle sets count
as one document.  In each band the members are first compared with a few of
them only, the same few wherever possible, which connects most groups.  Only
members that this leaves in another component are compared with the rest of
the band.  That goes block by block, on whole shingle sets: only the
components that links join leave the comparison of two blocks.  So no link
between components is missed, and pairs are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.links import components
from labledger.llm.words import HASH_BITS, mix, shingle_sets, slices, split_words
from labledger.session import materialize

#: Places of a document's signature.
PLACES = 150
#: Signature places compared between two looks at the posterior.
BATCH = 15
#: Chance at which a pair above the threshold may be dropped, by the bands and at each look.
MISS = 1e-5
#: Each puts ids in another order (by exclusive or); the first of a band in each is compared with all its members.
HEADS = (0, 0x5555555555555555, 0x2AAAAAAAAAAAAAAA)
#: Mean number of shingles in a block, and what a member with fewer counts as.
BLOCK, LEAST_LOAD = 1 << 17, 256
#: Shingles whose holders are counted at once.
WIDTH = 2048

_random = np.random.default_rng(9)
_FACTORS = _random.integers(0, 1 << 62, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 62, PLACES, np.uint64)


def band_shape(similarity: float) -> tuple[int, int]:
    """Number of bands, and of places in each, that miss a pair at ``similarity`` with chance ``MISS`` at most.

    Bands are as long, and so as selective, as the signature allows.
    """
    for rows in range(PLACES, 0, -1):
        differ = max(1 - similarity ** rows, 1e-300)
        if differ < 1 and (bands := math.ceil(math.log(MISS) / math.log(differ))) * rows <= PLACES:
            return bands, rows
    raise ValueError(f"signatures of {PLACES} places can't find pairs of similarity {similarity}")


def least_agreement(similarity: float) -> list[int]:
    """For each batch end, the fewest equal places that keep a pair.

    Places hold one byte of a minimum, so unequal ones agree by chance once in
    256.  The prior over similarities is uniform.
    """
    grid = np.linspace(0, 1, 4001)
    agree = np.clip(grid + (1 - grid) / 256, 1e-12, 1 - 1e-12)
    out = []
    for seen in range(BATCH, PLACES + 1, BATCH):
        for equal in range(seen + 1):
            log = equal * np.log(agree) + (seen - equal) * np.log(1 - agree)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() >= MISS * weight.sum():
                out.append(equal)
                break
    return out


def _sign(batches: Iterator[pa.RecordBatch], size: int, shape: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    n_bands, rows = shape
    for batch in batches:
        texts = batch.column("text")
        for i, j in slices(texts):
            found, bounds = shingle_sets(split_words(texts.slice(i, j - i)), size, j - i)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            starts = bounds[:-1][full]
            minima = np.empty((len(full), len(_FACTORS)), np.uint64)
            spread = mix(found)
            if len(full):
                for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                    minima[:, k] = np.minimum.reduceat((spread * factor + shift) >> np.uint64(16), starts)
            keys = [np.zeros(j - i, np.uint64), np.zeros(j - i, np.uint64)]
            if len(full):
                keys[0][full] = np.add.reduceat(spread, starts)
                keys[1][full] = np.add.reduceat(mix(spread + np.uint64(1)), starts)
            bands = np.zeros((len(full), n_bands), np.uint64)
            for row in range(rows):
                bands = mix(bands + minima[:, row:n_bands * rows:rows])
            bands = mix(bands + np.arange(n_bands, dtype=np.uint64))
            offsets = np.zeros(j - i + 1, np.int32)
            offsets[1:] = np.cumsum(counts > 0) * n_bands
            raw = minima.astype(np.uint8).tobytes()
            signatures = np.full(j - i, None, object)
            signatures[full] = [raw[k:k + len(_FACTORS)] for k in range(0, len(raw), len(_FACTORS))]
            yield pa.record_batch(
                [batch.column("id").slice(i, j - i), pa.array(counts.astype(np.int64)),
                 pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                 pa.array(signatures, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                names=["id", "n_shingles", "set_a", "set_b", "signature", "bands"])


def _plausible(batches: Iterator[pa.RecordBatch], least: list[int]) -> Iterator[pa.RecordBatch]:
    """Keep pairs that no batch of their signatures rules out."""
    for batch in batches:
        u, v = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                for c in ("sig_a", "sig_b"))
        alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        for look, needed in enumerate(least):
            part = slice(look * BATCH, (look + 1) * BATCH)
            equal[alive] += (u[alive, part] == v[alive, part]).sum(axis=1)
            alive = alive[equal[alive] >= needed]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _shingled(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each text, as packed hashes."""
    for batch in batches:
        for i, j in slices(batch.column("text")):
            found, bounds = shingle_sets(split_words(batch.column("text").slice(i, j - i)), size, j - i)
            ends = pa.py_buffer((bounds * found.itemsize).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), j - i, [None, ends, pa.py_buffer(found)])
            yield pa.record_batch([batch.column("id").slice(i, j - i), packed], names=["id", "shingles"])


def _shared_shingles(sets: list[bytes], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set marked ``left`` shares with each marked ``right``."""
    found = np.frombuffer(b"".join(sets), np.uint64)
    order = np.argsort(found)
    holder = np.repeat(np.arange(len(sets)), [len(x) // found.itemsize for x in sets])[order]
    found = found[order]
    place = np.cumsum(np.append(False, found[1:] != found[:-1]))
    several = np.bincount(place) > 1
    holder, place = holder[several[place]], (np.cumsum(several) - 1)[place[several[place]]]
    shared = np.zeros((left.sum(), right.sum()))
    for start in range(0, several.sum(), WIDTH):
        i, j = np.searchsorted(place, [start, start + WIDTH])
        holds = np.zeros((len(sets), WIDTH), np.float32)
        holds[holder[i:j], place[i:j] - start] = 1
        shared += holds[left] @ holds[right].T
    return shared


def _joined(cell: pa.Table, percent: int) -> pa.Table:
    """Components that links between the ``left`` and ``right`` members join, a row for each member at most."""
    left, right, component = (cell.column(c).to_numpy() for c in ("left", "right", "component"))
    sets = cell.column("shingles").to_pylist()
    sizes = np.array([len(x) // 8 for x in sets])
    shared = _shared_shingles(sets, left, right)
    linked = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
    lowest, before, none = component.copy(), None, np.iinfo(np.int64).max
    while before is None or (lowest != before).any():
        before = lowest.copy()
        reached = np.where(linked, lowest[right], none).min(axis=1, initial=none)
        lowest[left] = np.minimum(lowest[left], reached)
        reached = np.where(linked, lowest[left][:, None], none).min(axis=0, initial=none)
        lowest[right] = np.minimum(lowest[right], reached)
    a, b = np.unique(np.stack([component, lowest])[:, component != lowest], axis=1)
    return pa.table({"a": a, "b": b})


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose whole shingle sets are similar enough."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i, j in slices(batch.column("text_a"), 2048, 4 << 20):
            pair, sides = np.arange(j - i, dtype=np.uint64), []
            for column in ("text_a", "text_b"):
                found, bounds = shingle_sets(split_words(batch.column(column).slice(i, j - i)), size, j - i)
                sides.append((np.repeat(pair, np.diff(bounds)) << np.uint64(HASH_BITS)) | found)
            merged = np.sort(np.concatenate(sides))
            twice = merged[1:][merged[1:] == merged[:-1]] >> np.uint64(HASH_BITS)
            shared = np.bincount(twice.astype(np.int64), minlength=j - i)
            total = np.bincount((merged >> np.uint64(HASH_BITS)).astype(np.int64), minlength=j - i)
            keep[i:j] = 100 * shared >= percent * (total - shared)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(likely: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The links among ``likely`` pairs, by their whole texts."""
    needed = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = texts.join(needed, "id", "left_semi")
    sides = [held.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return materialize(likely.join(sides[0], "a").join(sides[1], "b").mapInArrow(
        partial(_similar, size=size, percent=percent), "a long, b long"), "document-links")


def _joined_within_bands(shared: DataFrame, labels: DataFrame, texts: DataFrame, size: int,
                         percent: int) -> DataFrame:
    """Pairs of components that links between members of a band join.

    A band's members outside its largest component are compared with all
    members.  Both are dealt into blocks by a hash of their ids, those outside
    first, and each two blocks to be compared are a group of their own, so no
    task holds a band.  Outside members of one block are compared along with
    the first block of the largest component.  Bands of two have been compared
    already.
    """
    members = materialize(shared.where("size > 2").select("band", "id").join(labels, "id"), "band-members")
    several = (members.groupBy("band", "component").agg(F.sum(F.greatest("n_shingles", F.lit(LEAST_LOAD))).alias("load"))
               .groupBy("band").agg(F.max(F.struct("load", "component")).alias("main"), F.sum("load").alias("load"))
               .where("load > main.load")
               .select("band", F.col("main.component").alias("main"),
                       F.ceil((F.col("load") - F.col("main.load")) / BLOCK).alias("n_outside"),
                       F.ceil(F.col("main.load") / BLOCK).alias("n_main")))
    outside, dealt = F.col("component") != F.col("main"), F.xxhash64("id")
    last = F.col("n_outside") - 1 + F.when(outside, F.col("n_main")).otherwise(0)
    cells = members.join(several, "band").select(
        "band", "id", "component", "n_outside",
        F.when(outside, F.pmod(dealt, "n_outside")).otherwise(
            F.col("n_outside") + F.pmod(dealt, "n_main")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")).where("block != other")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    cells = materialize(cells.select(
        "band", "id", "component", low.alias("low"), high.alias("high"), (F.col("block") == low).alias("left"),
        ((F.col("block") == high) | (high == F.col("n_outside"))).alias("right")), "open-bands")
    sets = texts.join(cells.select("id").distinct(), "id", "left_semi").mapInArrow(
        partial(_shingled, size=size), "id long, shingles binary").dropDuplicates(["id"])
    return cells.join(sets, "id").drop("id").groupBy("band", "low", "high").applyInArrow(
        lambda cell: _joined(cell, percent), "a long, b long")


def near_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component, kept`` for every row of ``docs``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    text's set holds its distinct runs of ``size`` words, or its whole word
    sequence if that is shorter.  Documents link when they share at least
    ``percent`` of the union of their sets.  ``component`` is the smallest id
    that links reach and ``kept`` marks the row with that id.  A null text, or
    one without words, has an empty set and links with nothing.  Rows that
    share an id count as one document.  A row without an id takes the
    component of equal texts, or null, and is never kept.  Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(rows.mapInArrow(
        partial(_sign, size=size, shape=band_shape(percent / 100)),
        "id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"), "signatures")
    sets = ["set_a", "set_b"]
    found = signed.where("n_shingles > 0 and id is not null")
    nodes = found.groupBy(sets).agg(F.min("id").alias("node"))
    single = found.join(nodes, sets).where("id = node").dropDuplicates(["id"])
    single = materialize(single.select("id", "n_shingles", "signature", "bands"), "distinct-signatures")

    member = single.select("id", F.explode("bands").alias("band"))
    heads = member.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.array(*(
        F.min(F.col("id").bitwiseXOR(F.lit(x))).bitwiseXOR(F.lit(x)) for x in HEADS)).alias("heads")).where("size > 1")
    shared = materialize(member.join(heads, "band"), "shared-bands")
    texts = rows.where("id is not null").join(single.select("id"), "id", "left_semi")
    pairs = shared.select("id", F.explode("heads").alias("head")).where("id != head").select(
        F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    sides = [single.select(F.col("id").alias(x), F.col("signature").alias(f"sig_{x}")) for x in "ab"]
    likely = materialize(pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(
        partial(_plausible, least=least_agreement(percent / 100)), "a long, b long"), "likely-pairs")
    group = components(_confirmed(likely, texts, size, percent))
    labels = materialize(single.select("id", "n_shingles").join(group, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")), "labels")

    joined = components(_joined_within_bands(shared, labels, texts, size, percent))
    labels = labels.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole")),
                         "component", "left").select(
        F.col("id").alias("node"), F.coalesce("whole", "component").alias("component"))

    found = nodes.join(labels, "node").select(*sets, "component")
    return (signed.select("id", "n_shingles", *sets).join(found, sets, "left")
            .select("id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False))))
