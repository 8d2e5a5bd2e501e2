"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labledger.llm import (decontaminate, embeddings, hilbert, language_model, links, minhash, mixing,
                           personal_data, quality, tokens, warc, words)
from labledger.session import new_run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANDOM = random.Random(3)
VOCABULARY = [f"w{i}" for i in range(400)]


def sentence(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


BASE = sentence(120)
ODD = [None, "", " \n\t ", "one", "ONE", "é ß İ 'll don't", BASE, BASE, BASE.upper(),
       BASE.replace("w1 ", "x "), BASE + " " + sentence(8), sentence(60), sentence(3000)]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, score string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, an id that repeats with its row, and columns named like the operators' own."""
    rows = [(i, x, f"s{i % 3}" if i % 5 else None, "en", len(x or ""), "kept", "kept") for i, x in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text, lower=True):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_word_hashes_tell_words_apart():
    found = words.split_words(pa.array(ODD, pa.string()))
    expected = [(i, w) for i, x in enumerate(ODD) for w in split(x)]
    assert found.doc.tolist() == [i for i, _ in expected]
    assert len(set(zip(found.hash.tolist(), (w for _, w in expected)))) == len({w for _, w in expected})
    long = "ab" * (words.CHUNK // 2 + 5)
    again = words.split_words(pa.array([f"x {long} y", long]))
    assert again.hash[1] == again.hash[3]


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    files = tokens.write_token_files(docs, new_run_dir(spark, "ids"), TOKENIZER)
    got = tokens.read_token_files(files).orderBy("start").collect()
    texts = ODD + ODD[-1:]
    at = 0
    for row, text in zip(got, texts, strict=True):
        ids = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert tokens.read_token_files(tokens.write_token_files(
        nothing, new_run_dir(spark, "ids"), TOKENIZER)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [1, 1, 2, 900], list(range(0, 70000, 7)), [0, 2 ** 62]])
def test_elias_fano_finds_every_entry(values):
    packed = tokens.EliasFano.from_bytes(tokens.EliasFano.build(np.array(values, np.int64)).to_bytes())
    assert packed.select(0, len(values)).tolist() == values
    for first in range(0, len(values), 611):
        assert packed.select(first, first + 1).tolist() == values[first:first + 1]


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ä b", "same"), (1, None, "same"), (2, "http://c", None), (None, "http://d", "same"),
             (4, "http://e", "ü" * 1000), (5, "http://f", "")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                new_run_dir(spark, "archives"))
    got = {r.id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 2: ("response", None),
        4: ("response", None), 5: ("revisit", 2)}
    assert got[4].payload.decode() == "ü" * 1000 and got[3].payload is None and got[3].payload_bytes == 4
    one = warc.read_records(index.where("url = 'http://e'")).collect()
    assert [r.id for r in one] == [4]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40, 60)]
    got = links.components(spark.createDataFrame(chain + [(1, 9), (9, 5), (7, 7)], "a long, b long"))
    assert {r.id: r.component for r in got.collect()} == {**{i: 40 for i in range(40, 61)}, 1: 1, 9: 1, 5: 1}


def test_near_documents_equal_brute_force(spark, docs, nothing):
    got = {r.id: r for r in minhash.near_documents(docs, size=2).collect()}
    sets = [set(zip(w, w[1:])) or {tuple(w)} - {()} for w in map(split, ODD)]
    group = list(range(len(ODD)))
    for _ in ODD:
        for a, b in itertools.combinations(range(len(ODD)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component, r.kept) for i, r in got.items()} == {
        i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    assert minhash.near_documents(nothing).count() == 0


def test_embeddings_equal_brute_force(spark):
    make = np.random.default_rng(1)
    base = make.standard_normal((60, 16))
    rows = np.concatenate([base, base[:30] + make.standard_normal((30, 16)) * 0.2, base[:5], base[:5] * 3])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.id: r for r in embeddings.near_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(rows))] == near.tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_benchmark_items_are_found_in_texts(spark, docs, nothing):
    item = " ".join(BASE.split()[20:50])
    benchmark = [(1, item), (2, item), (3, "one"), (4, None), (5, sentence(20)), (6, " ".join(BASE.split()[7:9])),
                 (7, " ".join(BASE.split()[116:])), (8, "")]
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontaminate.benchmark_leaks(docs, items).where("similarity = 1").collect()
    assert {(r.id, r.item_id) for r in got} == {
        (i, k) for i, x in enumerate(ODD) for k, t in benchmark if t and f" {t} " in f" {' '.join(split(x))} "}
    assert {(r.item_id, r.first_word, r.n_words) for r in got if r.id == 6} == {
        (1, 20, 30), (2, 20, 30), (6, 7, 2), (7, 116, 4)}
    short = decontaminate.benchmark_leaks(docs, items.where("item_id = 3")).collect()
    assert {(r.id, r.item_id) for r in short} == {(3, 3), (4, 3)}
    assert decontaminate.benchmark_leaks(nothing, items).count() == 0
    assert decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("n, blanks", [(330, 30), (230, 20)])
def test_items_are_found_where_a_shingle_repeats(n, blanks):
    # Made-up items and copies of them in which a run of one word, such as a dotted line, took the place of some words.
    random = np.random.default_rng(n)
    whole = [[f"v{x}" for x in random.integers(0, 10 ** 6, n)] for _ in range(40)]
    cut = [w[:50] + ["."] * blanks + w[50 + blanks:] for w in whole]

    def runs(w):
        return Counter(zip(*(w[i:] for i in range(5))))

    for texts, held in ((whole, cut), (cut, whole)):
        items = decontaminate.Items(list(range(40)), [" ".join(w) for w in held])
        text, item, alike, first, count = decontaminate._search(
            pa.array(["x y " + " ".join(w) + " z" for w in texts]), items, 0.8)
        assert text.tolist() == item.tolist() == list(range(40))
        for i in range(40):
            words_found = ["x", "y", *texts[i], "z"][first[i]:first[i] + count[i]]
            a, b = runs(words_found), runs(held[i])
            assert math.isclose(alike[i], (a & b).total() / (a | b).total())


def test_language_model_counts_and_probabilities(spark, docs, nothing):
    got = {r.id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    train = [i for i in [*range(len(ODD)), len(ODD) - 1] if i % 3]
    counts = Counter(w for i in train for w in [*split(ODD[i]), None])
    total = sum(counts.values())
    for i, text in enumerate(ODD):
        seen = [*split(text), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in seen)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(seen), sum(counts[w] > 0 for w in seen), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_reads_each_text_from_its_own_start(docs, order):
    got = {r.id: r.score for r in language_model.score_texts(docs, F.lit(True), order=order).collect()}
    texts = [[None, *split(x), None] for x in ODD + ODD[-1:]]
    counts = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, order + 1)
                     for i in range(n == 1, len(t) - n + 1))
    total = sum(n for k, n in counts.items() if len(k) == 1)
    kinds = sum(len(k) == 1 for k in counts)
    for i, t in enumerate(texts[:-1]):
        score = 0
        for at in range(1, len(t)):
            chance = (counts[t[at],] + language_model.ADDED) / (total + language_model.ADDED * (kinds + 1))
            for n in range(2, min(order, at + 1) + 1):
                state = counts[tuple(t[at - n + 1:at])]
                if state:
                    chance = (counts[tuple(t[at - n + 1:at + 1])] + language_model.PRIOR * chance) / (
                        state + language_model.PRIOR)
            score += math.log10(chance)
        assert math.isclose(got[i], score, rel_tol=1e-9)


def test_mix_meets_targets_and_limits(spark, docs, nothing):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.when(F.col("id") < 60, "a").when(F.col("id") < 3000, "b").alias("source"))
    got = mixing.mix_sources(many).groupBy("source").agg(
        F.first("mix_target").alias("target"), F.first("mix_source_size").alias("size"),
        F.sum(F.col("mix_size") * F.col("mix_copies")).alias("taken")).collect()
    assert {r.source: round(r.target) for r in got} == {"a": 540, "b": 6984, None: 10476}
    assert all(abs(r.taken - r.target) < 0.1 * r.target for r in got)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == len(ODD) + 1
    assert mixing.emit_copies(mixed).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*[(F.shiftright("id", 3 * i) % 8).alias(f"c{i}") for i in range(3)])
    path = cells.withColumn("at", hilbert.curve_index([F.col(f"c{i}") for i in range(3)], 3)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs, nothing):
    got = hilbert.hilbert_shards(docs, ["source", "lang", "n_chars"], 4, ties=["doc_id"]).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert hilbert.hilbert_shards(nothing, ["source", "n_chars"], 4).count() == 0


def test_personal_data_forms_and_patterns(spark, nothing):
    # Invented contact details.
    texts = [None, "", "é a@b.c_d@e.fg x@y", "1.2.3.4.5.6.7.8 300.1.1.1 01.2.3.4", "4111-1111 1111 1111, 4111111111111112",
             "+1 (555) 010-9999 +12 +1234567890123456", "9" * 5000, "no 555 0199"]
    texts += [f"mobile: +1 555 010 00{i}{i}" for i in range(1, 9)] + ["mobile: 555 010 7777"]
    got = {r.id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[2].spans] == [("email", 2, 7), ("email", 7, 14)]
    assert [tuple(s) for s in got[3].spans] == [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 34)]
    assert [tuple(s) for s in got[4].spans] == [("card", 0, 19)]
    assert [tuple(s) for s in got[5].spans] == [("phone", 0, 17)]
    assert [tuple(s) for s in got[16].found] == [("phone", 8, 20)]
    assert all(not got[i].found for i in range(16))
    assert personal_data.find_personal_data(nothing).count() == 0


def test_personal_data_is_found_in_ordinary_phrases(spark):
    # Invented contact details.
    new = {"call me at 555 010 7777": ("phone", "555 010 7777"),
           "so 555 010 8888, is where you reach us": ("phone", "555 010 8888"),
           "please write to jane at example dot com": ("email", "jane at example dot com"),
           "write to Joe [at] example.org.": ("email", "Joe [at] example.org"),
           "the login came from 2001:db8::17 again": ("ip", "2001:db8::17"),
           "write to 555 010 9999": None, "look at 555 010 6666": None, "we met at noon dot com": None}
    texts = [t for i in range(10, 22) for t in (
        f"call me at +1 555 010 00{i}", f"+1 555 010 01{i} is where you reach us", f"Write to ann{i}@example.com",
        f"a login came from 10.0.0.{i} today", "we met at noon", "look at this", "it is here", "to be from there")]
    got = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate([*new, *texts])), "doc_id long, text string")).collect()
    found = {r.id: [(s.kind, [*new, *texts][r.id][s.start:s.end]) for s in r.found] for r in got if r.found}
    assert found == {i: [x] for i, x in enumerate(new.values()) if x}


def test_quality_is_learned_from_labels(spark, docs, nothing):
    rows = [(i, sentence(40) if i % 2 else " ".join([RANDOM.choice(VOCABULARY)] * 40)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit(texts, texts.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    held = quality.score_quality(texts.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in held]) > 0.95
    scored = quality.score_quality(docs, model)
    assert scored.where("score between 0 and 1").count() == len(ODD) + 1
    assert quality.score_quality(nothing, quality.fit(nothing, texts.limit(0).withColumn("quality", F.lit(1)))).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts(monkeypatch):
    # Made-up texts: marker characters, spellings in both cases, composed and bare accents.
    texts = ["", None, "a\x01b \x01 c", "Hello, hello WORLD don't\n\tworld", "Å Å å", "  ", "hello",
             "<|ENDOFTEXT|> <|endoftext|> x<|EndOfText|>", "<|endoftext|>", "X<|endoftext|>"]
    encoder = tokens.WordEncoder(TOKENIZER)
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    for batch in (texts, texts[::-1], [None], texts):
        ids, counts = encoder.encode(pa.array(batch, pa.string()))
        own = np.split(ids, np.cumsum(counts)[:-1])
        assert [x.tolist() for x in own] == [
            encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in batch]


@pytest.mark.parametrize("percent", [50, 60, 80])
def test_near_documents_miss_no_link_of_a_large_crowd(spark, percent):
    """Variants of one text that mostly lie just below the threshold, with links between a few of them."""
    draw = random.Random(percent)
    words = [f"v{i}" for i in range(300)]
    changed = round(300 * (1 - (2 * percent / (100 + percent)) ** 0.5) * 1.15)
    texts = []
    for i in range(240):
        own = list(words)
        for at in draw.sample(range(300), changed):
            own[at] = f"x{i}-{at}"
        texts.append(own)
        if i % 12 == 0:
            texts.append(own[:-3] + ["end", "of", f"text{i}"])
    draw.shuffle(texts)
    sets = [set(t) for t in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.id: r.component for r in minhash.near_documents(rows, size=1, percent=percent).collect()}
    assert 20 < len(set(got.values())) < len(texts)
    assert got == {i: root(i) for i in range(len(texts))}


@pytest.mark.parametrize("own_words, joined", [(1, 39), (30, 0)])
def test_a_crowd_compared_within_a_band_gives_no_more_rows_than_members(own_words, joined):
    """All 780 pairs of these sets are links, or none is though all are close."""
    common = np.arange(200, dtype=np.uint64)
    sets = [np.append(common, np.arange(own_words, dtype=np.uint64) + np.uint64(1000 * i)).tobytes()
            for i in range(1, 41)]
    cell = pa.table({"left": [i < 20 for i in range(40)], "right": [True] * 40, "component": range(100, 140),
                     "shingles": pa.array(sets, pa.binary())})
    got = minhash._joined(cell, 80).to_pydict()
    assert len(got["a"]) == joined and set(got["b"]) <= {100}


def test_bands_find_pairs_at_every_threshold():
    for similarity in (0.3, 0.5, 0.6, 0.8, 0.95, 1.0):
        bands, rows = minhash.band_shape(similarity)
        assert bands * rows <= minhash.PLACES and (1 - similarity ** rows) ** bands <= minhash.MISS
    with pytest.raises(ValueError):
        minhash.band_shape(0.01)
