"""Clean a document table and pack it for training.

Low-quality documents, copies, near copies and documents that hold benchmark
items go; what stays is packed into sequences of 2048 tokens.  Each stage takes
(spark, docs, folder of Parquet tables) and works on all that its predecessor
kept; all but the last return the columns of ``docs``.  A sequence is the
``ids`` of the rows with its sequence_id, joined in the order of ``offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from charla.llm import decontamination, exact, packing, quality, simhash
from charla.llm.jobs import document_fold, tokenizer_file
from charla.llm.scratch import Scratch
from charla.sources.readers import read_dataset


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier well formed than not."""
    labels = read_dataset(spark, folder, "labels").filter(document_fold(3) != 1)
    model = quality.train_quality_model(docs, labels)
    return quality.score_quality(docs, model).filter("quality_score >= 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles differ in 4 bits at most."""
    return simhash.keep_one_of_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_dataset(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document's pieces and where they lie in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_dataset(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, folder), f"stage-{k + 1}")
    return docs
