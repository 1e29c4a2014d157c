"""Exact duplicates by radix partitioning on the texts' own bytes.

Texts are split by byte length, then by successive runs of bytes.  A group
leaves the recursion when it has one row or when its texts have ended;
membership is decided by the bytes themselves, never by a digest.  Runs grow
sixteenfold, so the number of passes is logarithmic in the longest text, and
each pass only carries what is left of texts that still have company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch

FIRST_RUN = 32
GROWTH = 16


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with keep_id, group_size and kept.

    Rows with identical texts form a group (NULL counts as empty).  The row
    with the largest doc_id stays and gives keep_id; if several rows share
    that doc_id, or none has one, exactly one of them stays.  Columns of
    ``docs`` named like the result's are replaced.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    columns = [c for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    rows = docs.select(F.struct(*columns).alias("row"))  # so that no column clashes with a working one
    text = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")

    def verdict(rows: DataFrame, keep, size, kept) -> DataFrame:
        return rows.select("row.*", keep.alias("keep_id"), size.cast("long").alias("group_size"), kept.alias("kept"))

    # The first digit needs no text beyond its first bytes, and most texts part here.
    rows = rows.withColumns({"size": F.octet_length(text), "run": F.substring(text, 1, FIRST_RUN)})
    shared = rows.groupBy("size", "run").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    total = docs.count()
    rows = join_groups(rows, shared, ["size", "run"], "n", total, "left").withColumn("id", F.monotonically_increasing_id())
    rows = scratch.save(rows, "split-0")
    result = verdict(rows.filter("n is null"), F.col("row.doc_id"), F.lit(1), F.lit(True))

    # group names the texts that agree up to here; at is where the present run starts.
    left = rows.filter("n > 1").drop("n").withColumn("group", F.lit(0).cast("long"))
    at, length, level = 1, FIRST_RUN, 0
    while not left.isEmpty():
        level += 1
        digit = ["size", "group", "run"]
        groups = left.groupBy(digit).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("row.doc_id", "id")).alias("top"))
        split = scratch.save(join_groups(left, groups, digit, "n", total), f"split-{level}")
        ended = (F.col("n") == 1) | (F.col("size") < at + length)
        result = result.unionAll(verdict(split.filter(ended), F.col("top.doc_id"), F.col("n"), F.col("id") == F.col("top.id")))
        at, length = at + length, length * GROWTH
        left = split.filter(~ended).select(
            "row", "size", "id", F.col("top.id").alias("group"), F.substring(text, at, length).alias("run")
        )
    return result


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts, as ``mark_exact_duplicates`` picks it."""
    return mark_exact_duplicates(docs).filter("kept").select(docs.columns)
