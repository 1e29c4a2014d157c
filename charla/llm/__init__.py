"""Preparation of text corpora for language-model training, on Spark.

Quality scoring, exact and near duplicates, repeated passages, benchmark
leaks, language identification, main-text extraction, sequence likelihoods,
sharding and sequence packing.  Every operator takes and returns DataFrames;
``jobs`` holds the entry points that read a folder of Parquet tables.
"""
