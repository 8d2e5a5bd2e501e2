"""Corpus jobs over a folder of tables, each taking (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm import (decontaminate, divergence, embeddings, fill_middle, hilbert, language_model, minhash,
                           mixing, personal_data, quality, tokens, warc)
from labledger.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    index = warc.write_archives(_table(spark, root, "pages"), new_run_dir(spark, "archives"))
    return warc.read_records(index, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find benchmark items in all documents."""
    return decontaminate.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark")) \
        .withColumnRenamed("id", "doc_id")


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings of nearly the same direction and group them."""
    return embeddings.near_vectors(_table(spark, root, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share most of their word pairs."""
    return minhash.near_documents(_table(spark, root, "documents"), size=2).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token ids and sum up each as read back from the files."""
    files = tokens.write_token_files(_table(spark, root, "documents"), new_run_dir(spark, "token-ids"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return tokens.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a language model of nine tenths of them."""
    train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return language_model.score_texts(_table(spark, root, "documents"), train).select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to the sources' default weights, and show what each contributes."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Cut all documents into 16 shards that suit filters on source, language and length."""
    text = F.coalesce("text", F.lit(""))
    placed = hilbert.hilbert_shards(_table(spark, root, "documents"), ["source", "lang", "n_chars"], 16,
                                    ties=[F.xxhash64("text"), "doc_id"])
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in all documents, and count each fixed form."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    every = F.array_sort(F.concat("spans", "found"), lambda a, b: F.when(a["kind"] == b["kind"], a["start"] - b["start"])
                         .otherwise(F.array_position(kinds, a["kind"]) - F.array_position(kinds, b["kind"])).cast("int"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
          for k in personal_data.KINDS],
        F.sha2(_span_list(F.col("spans")), 256).alias("base_sha256"), _span_list(every).alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents' quality, learning from labels outside a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, root, "documents")
    model = quality.fit(docs, _table(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def middles_filled_in(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, and restore each from its result."""
    done = fill_middle.fill_in_middle(_table(spark, root, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"), F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2("fim_output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore_text(F.col("fim_output"), F.col("fim_form")), 256).alias("restored_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of all documents by their words, within each language."""
    return divergence.audit_sources(_table(spark, root, "documents"))
