"""The stages of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline
from labledger.session import new_run_dir

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, row string, "
          "longest string, mix_size string, _text string, copy string")


@pytest.fixture(scope="module")
def texts():
    """Sentences of plain words are good, runs of odd characters poor."""
    draw = random.Random(8)
    good = [" ".join(draw.choice(["the", "cat", "river", "green", "walks", "under", "stone", "light"]) + draw.choice("aeiou")
                     for _ in range(60)) for _ in range(40)]
    return good, [" ".join(f"#{draw.random():.9f}$$" for _ in range(60)) for _ in range(40)]


def folder(spark, texts, labels=None, items=()):
    good, poor = texts
    root = new_run_dir(spark, "pipeline-test")
    rows = [(i, x, "en", f"s{i % 2}", len(x)) for i, x in enumerate([*good, *poor])]
    rows += [(80, None, None, None, None), (81, "", "en", "s1", 0), (82, good[0], "en", "s1", 5), (82, good[0], "en", "s1", 5)]
    spark.createDataFrame([(*r, *["mine"] * 6) for r in rows], SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(80)] if labels is None else labels
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_clean_documents_and_all_columns(spark, texts):
    good, _ = texts
    short = good[3].split()[7]
    root = folder(spark, texts, items=[short, " ".join(good[5].split()[10:40])])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns and after.where("copy <> 'mine' or score <> 'mine'").count() == 0
        after.write.parquet(path := new_run_dir(spark, "stage"))
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.collect()})
    quality, apart, clean, mixed = kept
    assert set(range(40)) <= quality and not quality & set(range(40, 80))
    assert len(apart & {0, 82}) == 1 and set(range(1, 40)) <= apart
    # The one-word item stands in ordinary texts; only the long one is a leak.
    assert apart - clean == {5}
    assert mixed <= clean and mixed


def test_an_item_of_few_words_is_a_leak_where_it_is_the_whole_text(spark, texts):
    root = folder(spark, texts, items=["Green stone"])
    docs = spark.createDataFrame([(1, "green  Stone "), (2, "a green stone"), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, root).collect()} == {2, 3, 4}


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(999, 0), (1, 1)]])
def test_labels_that_tell_nothing_are_an_error(spark, texts, labels):
    root = folder(spark, texts, labels)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with pytest.raises(ValueError, match="labels"):
        corpus_pipeline.drop_poor_texts(spark, docs, root)
    assert corpus_pipeline.drop_poor_texts(spark, docs.limit(0), root).count() == 0


def test_no_documents(spark, texts):
    root = folder(spark, texts, items=["an item of more than five words"])
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
