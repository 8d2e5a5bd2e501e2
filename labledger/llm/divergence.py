"""How sources of a corpus differ in their words, exactly, for every pair of sources of a language.

A source is described by how often it uses each term.  Few terms share a high
count and very many share a low one, so each source is stored as one bitset of
terms for every count that occurs, zero included.  For two sources, the bits
that two such sets have in common say how many terms have this pair of counts,
and the difference of two probabilities has to be worked out once per pair of
counts instead of once per term.

Terms are numbered by how often their language uses them and cut into blocks.
Frequent terms, which have many counts, then share a few blocks, and in all
others the sets are few.  Blocks are independent and add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.llm.words import slices, text_buffer
from labledger.operators.identity import assign_identity
from labledger.session import materialize

#: Terms in a block, a multiple of 64.
BLOCK = 512
#: Probabilities are whole numbers of this part.
SCALE = 10 ** 9
#: Added to every count, so that no probability is zero.
PRIOR = 5

# Terms are runs of ASCII letters and of all characters beyond ASCII; A-Z count as a-z.
_AS_TERMS = np.full(256, 0x20, np.uint8)
_AS_TERMS[0x80:] = np.arange(0x80, 0x100)
_AS_TERMS[0x61:0x7B] = _AS_TERMS[0x41:0x5B] = np.arange(0x61, 0x7B)

COUNTS = "lang string, source string, term string, uses long, docs long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each group in a batch: uses, and texts that use them; each group also gets a row without a term."""
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        kinds = max(len(sources.dictionary), 1)
        groups = langs.indices.to_numpy() * np.int64(kinds) + sources.indices.to_numpy()
        for i, j in slices(batch.column(2), most_docs=1 << 20, most_bytes=16 << 20):
            data, offsets = text_buffer(batch.column(2).slice(i, j - i))
            spaced = pa.LargeStringArray.from_buffers(j - i, pa.py_buffer(offsets.astype(np.int64)),
                                                      pa.py_buffer(_AS_TERMS[data]))
            lists = pc.split_pattern(spaced, " ")
            found = pc.list_flatten(lists).dictionary_encode()
            n = max(len(found.dictionary), 1)
            pairs = pc.list_parent_indices(lists).to_numpy() * np.int64(n) + found.indices.to_numpy()
            pairs, uses = np.unique(pairs, return_counts=True)
            keys, at = np.unique(groups[i:j][pairs // n] * np.int64(n) + pairs % n, return_inverse=True)
            uses, docs = np.bincount(at, uses, len(keys)).astype(np.int64), np.bincount(at, minlength=len(keys))
            words = found.dictionary.take(pa.array(keys % n)).cast(pa.string())
            some = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            here = np.unique(groups[i:j])
            group = np.concatenate([keys[some] // n, here])
            none = np.zeros(len(here), np.int64)
            yield pa.record_batch([
                langs.dictionary.take(pa.array(group // kinds)), sources.dictionary.take(pa.array(group % kinds)),
                pa.concat_arrays([words.filter(pa.array(some)), pa.nulls(len(here), pa.string())]),
                pa.array(np.concatenate([uses[some], none])), pa.array(np.concatenate([docs[some], none]))],
                names=["lang", "source", "term", "uses", "docs"])


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, uses, docs`` over all texts; each group also has a row with a null term."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    found = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    return found.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def _probability(uses: str, total: str) -> Column:
    """A term's share of its group as whole parts, in decimals since the product can pass 64 bits."""
    share = F.expr(f"(cast({uses} as decimal(20,0)) + {PRIOR}) * {SCALE} div (cast({total} as decimal(20,0)) + {PRIOR} * terms)")
    return (share + 1).cast("long")


def _levels(places: np.ndarray, uses: np.ndarray, terms: slice) -> tuple[list[int], np.ndarray]:
    """The counts of one source in a block that has ``terms``, and for each the bitset of its terms."""
    held, at = np.unique(uses, return_inverse=True)
    bits = np.zeros((len(held) + 1, BLOCK), bool)
    bits[at, places] = True
    bits[-1, terms] = ~bits[:-1, terms].any(0)
    return [*held.tolist(), 0], np.packbits(bits, axis=1).view(np.uint64)


def _compare_sources(block: pa.Table) -> pa.Table:
    """The differences of all pairs of sources over the terms of one block."""
    block = block.sort_by("source")
    names = block.column("source").to_pylist()
    terms, first, number = (block.column(c)[0].as_py() for c in ("terms", "first", "block"))
    # A language's first and last block can hold terms of its neighbours too.
    here = slice(max(first - number * BLOCK, 0), min(first + terms - number * BLOCK, BLOCK))
    bits, share, starts = [], [], [0]
    for total, held in zip(block.column("total").to_pylist(), block.column("held").to_pylist()):
        held = held or []
        counts, sets = _levels(np.array([h["place"] for h in held], np.int64), np.array([h["uses"] for h in held], np.int64), here)
        bits.append(sets)
        share += [1 + SCALE * (c + PRIOR) // (total + PRIOR * terms) if terms else 0 for c in counts]
        starts.append(len(share))
    bits, share, starts = np.concatenate(bits), np.array(share, np.int64), np.array(starts)
    out = []
    for i in range(len(names) - 1):
        mine, others = slice(starts[i], starts[i + 1]), slice(starts[i + 1], None)
        summed = np.zeros(len(share) - starts[i + 1], np.int64)
        for level, p in zip(bits[mine], share[mine]):
            common = np.bitwise_count(bits[others] & level).sum(1, dtype=np.int64)
            summed += common * np.abs(share[others] - p)
        out.append(np.add.reduceat(summed, starts[i + 1:-1] - starts[i + 1]))
    a, b = np.triu_indices(len(names), 1)
    names = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([block.column("lang")[0].as_py()] * len(a), pa.string()),
                     "a": names.take(pa.array(a)), "b": names.take(pa.array(b)),
                     "value": pa.array(np.concatenate(out) if out else np.zeros(0, np.int64))})


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """What sets each source apart: ``lang, source, part, item, value, rank``.

    Each language keeps the terms that at least ``least_docs`` of its texts
    use.  A source's probability of a term is its count plus ``PRIOR`` over the
    sum of these, in parts of ``SCALE``, rounded down, plus 1.  Part ``pair``
    has every other source of the language with the sum of absolute
    differences over all kept terms.  Part ``term`` has the ``top`` terms that
    the source uses more than its whole language does, with the difference.
    Ranks go by falling value, then by item.

    A null text, language or source counts as empty.  Sources without any term
    are compared too; where a language keeps no term, differences are 0.  No
    texts give no rows.  All arithmetic is on whole numbers.
    """
    counts = materialize(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    # A term's row holds an entry per source at most.
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"),
        F.collect_list(F.struct("source", "uses")).alias("held")).where(F.col("docs") >= least_docs).drop("docs")
    numbered = assign_identity(kept, "number", ["lang", F.col("lang_uses").desc(), "term"], start=0)
    held = numbered.select("lang", "term", "number", "lang_uses", F.explode("held").alias("_")).select("*", "_.*").drop("_")
    langs = numbered.groupBy("lang").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("terms"),
                                         F.sum("lang_uses").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = materialize(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "first", "terms", "lang_total"]), "sources")

    sets = held.groupBy("lang", "source", F.expr(f"number div {BLOCK}").alias("block")).agg(
        F.collect_list(F.struct((F.col("number") % BLOCK).alias("place"), "uses")).alias("held"))
    blocks = groups.select("lang", "source", "total", "first", "terms", F.explode(F.expr(
        f"sequence(first div {BLOCK}, greatest(first + terms - 1, first) div {BLOCK})")).alias("block"))
    sums = (blocks.join(sets, ["lang", "source", "block"], "left").groupBy("lang", "block")
            .applyInArrow(_compare_sources, "lang string, a string, b string, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                              F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = sums.select("lang", sides.alias("side"), "value").select("lang", "side.*", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    above = held.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        (_probability("uses", "total") - _probability("lang_uses", "lang_total")).alias("value")).where("value > 0")
    terms = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    parts = [(pairs.withColumn("rank", F.row_number().over(order)), "pair"), (terms, "term")]
    pair, term = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for df, part in parts]
    return pair.unionByName(term)
