"""Ready-made corpus jobs: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charla.llm import decontamination, divergence, exact, extraction, language, likelihood, packing, passages, privacy, quality, sharding, simhash
from charla.sources.readers import read_dataset


def tokenizer_file() -> str:
    """The word BPE vocabulary in the folder that TOKENIZER_DIR names on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    rows = exact.mark_exact_duplicates(read_dataset(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return rows.select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, 4 differing bits at most."""
    rows = simhash.near_duplicates(read_dataset(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_dataset(spark, folder, "documents"), tokenizer_file())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces)


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """40 shards whose row counts differ by at most one; equal texts share a shard as far as they fit."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_dataset(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("text_md5"),
    )
    placed = sharding.balanced_shards(rows, link="text_md5", n_shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has."""
    rows = passages.remove_repeated_passages(read_dataset(spark, folder, "documents"), window=50)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_benchmark_passages(read_dataset(spark, folder, "documents"), read_dataset(spark, folder, "benchmark"))


def document_fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's text modulo ``folds``; fold 1 is held out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is well formed, learnt from the labels outside the held-out third."""
    docs, labels = read_dataset(spark, folder, "documents"), read_dataset(spark, folder, "labels")
    model = quality.train_quality_model(docs, labels.filter(document_fold(3) != 1))
    scored = quality.score_quality(docs.select("doc_id", "text", "n_chars"), model)
    score = F.col("quality_score")
    return scored.select("doc_id", (document_fold(3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, learnt from all but the held-out fifth."""
    docs = read_dataset(spark, folder, "documents").withColumn("learn", document_fold(5) != 1)
    return likelihood.score_texts(docs, "learn").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_dataset(spark, folder, "pages").select("page_id", "url", "html")
    texts = extraction.extract_main_text(pages, extraction.train_labeller(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page: German, English, Spanish or French."""
    model = language.train_text_model(read_dataset(spark, folder, "documents"), ["de", "en", "es", "fr"])
    pages = read_dataset(spark, folder, "pages").select("page_id", "url", "html")
    return language.identify_languages(pages, model)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each language's sources differs, by pairs and by leading terms."""
    return divergence.source_divergences(read_dataset(spark, folder, "documents"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, or words that give some away."""
    found = privacy.find_private_data(read_dataset(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*privacy.KINDS))
    counts = [F.size(privacy.of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
