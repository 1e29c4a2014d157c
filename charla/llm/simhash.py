"""SimHash fingerprints of whole texts and the near-duplicate groups they form.

The search embeds a 64-bit fingerprint as 32 bit counts, one for each pair of
bits.  The Manhattan distance of two such vectors never exceeds the number of
differing bits, so fingerprints within k bits have a half (16 counts) within
k // 2, or the other half within k - 1 - k // 2.  A range join on the grid of
those halves finds all candidates; the bits themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.components import connected_components
from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash: a bit is set if it is set in over half the shingles' XXH64."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = max(0, len(words) - shingle_words)
    starts = [0, *ends[:last].tolist()]
    stops = (ends[len(words) - last - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and bits (the fingerprint as a signed long) of every row.

    Words are runs outside ASCII white space, A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words, or NULL,
    has fingerprint 0.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("bits", T.LongType())])
    return rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), schema)


def _pair_counts(half: Column) -> Column:
    """Bit counts of the 16 bit pairs of a 32-bit half, each in two bits."""
    return half - F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))


def _within_one(cell: Column) -> Column:
    """The cell and all grid cells at Manhattan distance 1 (counts go from 0 to 2)."""
    near = []
    for i in range(16):
        count = F.shiftright(cell, 2 * i).bitwiseAND(F.lit(3))
        near += [F.when(count < 2, cell + (1 << 2 * i)), F.when(count > 0, cell - (1 << 2 * i))]
    return F.array_compact(F.array(cell, *near))


def near_pairs(bits: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs a < b of distinct fingerprints (column bits) that differ in 1 to ``max_bits`` bits.

    ``max_bits`` is at most 5, which grid cells next to each other can answer.
    """
    if not 1 <= max_bits <= 5:
        raise ValueError("max_bits must be between 1 and 5")
    radii = (max_bits // 2, max_bits - 1 - max_bits // 2)
    wide = bits.select(
        "bits",
        _pair_counts(F.shiftrightunsigned("bits", 32)).alias("upper"),
        _pair_counts(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))).alias("lower"),
    )

    def cells(half: str, spread: bool) -> DataFrame:
        return wide.select("bits", F.explode(_within_one(F.col(half))).alias("cell")) if spread else wide.select("bits", F.col(half).alias("cell"))

    found = None
    for half, radius in zip(("upper", "lower"), radii):
        # both sides step by one to meet at distance 2; one side does for distance 1
        left, right = cells(half, radius > 0).alias("l"), cells(half, radius > 1).alias("r")
        # the cells are many times the fingerprints, which size estimates miss: never broadcast them
        pairs = left.join(
            right.hint("merge"),
            (F.col("l.cell") == F.col("r.cell"))
            & (F.col("l.bits") < F.col("r.bits"))
            & (F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_bits),
        ).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))
        found = pairs if found is None else found.unionAll(pairs)
    return found.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, bits and component_id (the smallest doc_id reachable) of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    equal fingerprints are joined as one node first, so copies cost nothing.
    component_id is NULL only if no row of a component has a doc_id.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    nodes = scratch.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "distinct")
    pairs = near_pairs(nodes.select("bits"), max_bits)
    roots = connected_components(pairs, scratch).withColumnRenamed("node", "bits")
    linked = nodes.join(roots.hint("merge"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = linked.select("bits", "n", "root").join(firsts.hint("merge"), "root").select("bits", "n", "component_id")
    return join_groups(prints, members, ["bits"], "n", prints.count()).select("doc_id", "bits", "component_id")


def keep_one_of_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows that share that doc_id are reduced to one; rows without any doc_id
    are all kept, since nothing tells them apart.
    """
    named, unnamed = docs.filter("doc_id is not null"), docs.filter("doc_id is null")
    groups = near_duplicates(named, shingle_words, max_bits)
    kept = groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = Scratch(docs.sparkSession, "near-duplicates").save(kept, "kept")
    once, again = (named.join(kept.filter(f).select("doc_id").hint("merge"), "doc_id", "left_semi") for f in ("rows = 1", "rows > 1"))
    result = once.unionAll(unnamed)
    if not kept.filter("rows > 1").isEmpty():
        result = result.unionAll(again.dropDuplicates(["doc_id"]))
    return result.select(docs.columns)
