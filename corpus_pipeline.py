"""From raw documents to token ids: the stages that prepare a training corpus.

Documents of poor quality go, one of each group of near-duplicates stays,
documents that hold benchmark items go, sources are mixed to their target
weights, and what is left is written as token ids.  Each stage takes and
returns a table with the columns of ``documents``; the last one lists the
documents as written.  Columns may be null and have any names besides
``doc_id``, ``text`` and ``source``.  Tables without rows give none.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm import decontaminate, minhash, mixing, quality, tokens
from labledger.session import materialize, new_run_dir

TOKENIZER = "word_bpe_49k.json"


#: Benchmark items of fewer words stand in ordinary texts too.
TELLING_WORDS = 5


def _renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operator adds, whatever columns there are, and these names by the old ones."""
    names = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _row(names: dict[str, str]) -> Column:
    """Tells documents apart even where ids are null or repeat with other texts."""
    return F.xxhash64(names["doc_id"], names["text"])


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep what the classifier, trained on the folder's labels, finds good.

    Labels must mark some of the documents good and some poor.  Without that
    nothing can be told, so this is an error unless there are no documents.
    """
    weights, bias = quality.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    if not weights.any() and not docs.isEmpty():
        raise ValueError(f"the labels in {root} don't mark both good and poor documents")
    texts, names = _renamed(docs)
    scored = quality.score_quality(texts, (weights, bias), text_col=names["text"])
    return scored.where(F.col("score") >= quality.GOOD).drop("score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group; texts without words are no duplicates, but repeated rows are."""
    texts, names = _renamed(docs)
    texts = texts.withColumn("row", _row(names))
    groups = minhash.near_documents(texts.select("row", F.col(names["text"]).alias("text")), id_col="row")
    return (texts.join(groups.where("kept").select(F.col("id").alias("row")), "row", "left_semi")
            .dropDuplicates(["row"]).drop("row").toDF(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that hold no benchmark item.

    An item of few words only counts where it is the whole text.
    """
    texts, names = _renamed(docs)
    texts = texts.withColumn("row", _row(names))
    leaks = decontaminate.benchmark_leaks(texts.select("row", F.col(names["text"]).alias("text")),
                                          spark.read.parquet(f"{root}/benchmark.parquet"), id_col="row")
    longest = leaks.groupBy(F.col("id").alias("row")).agg(F.max("n_words").alias("longest"))
    leaked = (F.col("longest") >= TELLING_WORDS) | (F.col("longest") >= mixing.word_count(F.col(names["text"])))
    return (texts.join(longest, "row", "left").where(~F.coalesce(leaked, F.lit(False)))
            .drop("row", "longest").toDF(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    texts, names = _renamed(docs)
    mixed = mixing.mix_sources(texts, id_col=names["doc_id"], text_col=names["text"], source_col=names["source"])
    return mixing.emit_copies(mixed).toDF(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the corpus as token ids; one row per document, with its place in the files."""
    files = tokens.write_token_files(docs, new_run_dir(spark, "corpus-ids"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return tokens.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn, each written before the next one starts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "corpus")
    return docs
