"""The comparison of sources by their words, against a count of every term for every pair."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from labledger.llm import divergence, queries
from tests.conftest import sf_dir

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_version(rows, least_docs, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(uses[lang, s]) for s in sources}, shares(whole)
        found = defaultdict(list)
        for s, o in permutations(sources, 2):
            found[s, "pair"].append((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o))
        for s in sources:
            found[s, "term"] = [(q[t] - p[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
        for (s, part), items in found.items():
            for rank, (value, _, item) in enumerate(sorted(items), 1):
                if part == "pair" or rank <= top:
                    out.add((lang, s, part, item, -value, rank))
    return out


def same(df, expected):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_documents(spark):
    root = sf_dir("sf0.01")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("lang", "source", "text").collect()
    same(queries.source_divergence(spark, root), plain_version(rows, 30, 50))


def test_odd_rows(spark):
    """Null and empty values, ties, a source without terms, a language that keeps none, and a hot source."""
    common = " ".join(f"t{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" * (1 + i % 3) for i in range(1500))
    rows = [("en", f"s{i % 4}", f"The the {'cat' * (i % 3)} É-dog_{i} zz y K\x7fx {common[:i * 40]}") for i in range(60)]
    rows += [("en", "hot", common + " only here only")] * 70 + [("en", "hot", "word " * 300_000)]
    rows += [(None, None, None), ("", "a", ""), ("en", None, "the the"), ("en", "bare", "12 34 ..."), ("de", "x", "once")]
    rows += [("de", "y", None), ("fr", "alone", "un deux")] * 2
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "lang string, source string, text string, uses int, term string")
    for least in (2, 3):
        same(divergence.audit_sources(docs.repartition(5), least_docs=least, top=4), plain_version(rows, least, 4))


def test_large_counts_and_no_rows(spark):
    big = spark.createDataFrame([(3 * 10 ** 12, 4 * 10 ** 12, 7)], "uses long, total long, terms long")
    assert big.select(divergence._probability("uses", "total")).first()[0] \
        == 1 + 10 ** 9 * (3 * 10 ** 12 + 5) // (4 * 10 ** 12 + 35)
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 511, 512])
def test_levels_cover_each_term_once(size):
    import numpy as np

    counts, sets = divergence._levels(np.arange(size // 2), np.arange(size // 2) % 7 + 1, slice(0, size))
    assert np.bitwise_count(sets).sum() == size and counts[-1] == 0
