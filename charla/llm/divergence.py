"""How much the word use of a language's sources differs.

Arrow kernels lower, split, encode and count the terms of whole texts inside
the tasks; Spark merges the partial counts.  Each language's kept terms are then
cut into column shards, in which the smoothed shares of all its sources stand
side by side.  All arithmetic is in whole numbers, so shards add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charla.llm.scratch import Scratch
from charla.llm.words import blocks

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARE = 1_000_000_000
SHARD_CELLS = 2_000_000
HELD_ROWS = 300_000


def _merged(parts: list[pa.Table]) -> pa.Table:
    """Partial counts with one row a (lang, source, term)."""
    sums = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns(["lang", "source", "term", "n", "docs"] if sums.column_names[0] == "lang" else ["n", "docs", "lang", "source", "term"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a NULL term counts a group's rows."""
    held: list[pa.Table] = []
    for rows, *_ in blocks(batches):
        groups = {k: pc.fill_null(rows.column(k), "") for k in ("lang", "source")}
        lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(rows.column("text"), "")), pattern=SEPARATORS)
        doc, terms = pc.list_parent_indices(lists), pc.list_flatten(lists)
        real = pc.not_equal(terms, "")
        encoded = pc.dictionary_encode(terms.filter(real))
        # one row a document and term first, which also gives the number of documents
        table = pa.table({"doc": doc.filter(real), "code": encoded.indices}).group_by(["doc", "code"]).aggregate([([], "count_all")])
        doc = table["doc"].combine_chunks()
        counted = {k: v.take(doc) for k, v in groups.items()}
        held.append(pa.table({**counted, "term": encoded.dictionary.take(table["code"].combine_chunks()), "n": table["count_all"].cast(pa.int64()), "docs": pa.array(np.ones(len(doc), np.int64))}))
        none = pa.array([None] * rows.num_rows, pa.string())
        held.append(pa.table({**groups, "term": none, "n": pa.array(np.zeros(rows.num_rows, np.int64)), "docs": pa.array(np.ones(rows.num_rows, np.int64))}))
        if sum(t.num_rows for t in held) > HELD_ROWS:
            held = [_merged(held)]
            if held[0].num_rows > HELD_ROWS // 2:
                yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from _merged(held).combine_chunks().to_batches()


def smoothed_shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SHARE * (count + 2) / (total + 2 * terms)), exactly, for totals up to 9e15."""
    whole = totals + 2 * terms
    rest, share = counts + 2, np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):  # SHARE is three thousands multiplied
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(terms: pd.DataFrame, sources: pd.DataFrame, top: int) -> pd.DataFrame:
    """The sums and the leading terms of one column shard, for all sources of its language."""
    columns = ["lang", "source", "part", "item", "value"]
    sources = sources.sort_values("source").reset_index(drop=True)
    lang, names, kept = sources["lang"][0], sources["source"].to_numpy(), int(sources["kept"][0])
    place = {s: i for i, s in enumerate(names)}
    counts = np.zeros((len(names), len(terms)), np.int64)
    for t, found in enumerate(terms["sources"] if len(terms) else ()):
        for entry in found:
            counts[place[entry["source"]], t] = entry["n"]
    words = terms["term"].to_numpy() if len(terms) else np.zeros(0, object)
    shares = smoothed_shares(counts, sources["total"].to_numpy(np.int64)[:, None], kept)
    out = []
    for i, name in enumerate(names):
        sums = _gap(shares[i], shares).sum(1)
        out += [(lang, name, "pair", names[j], int(sums[j])) for j in range(len(names)) if j != i]
    if len(terms):
        of_lang = smoothed_shares(terms["n"].to_numpy(np.int64), np.int64(sources["total"].sum()), kept)
        order = np.argsort(np.argsort([w.encode() for w in words], kind="stable"))
        for i, name in enumerate(names):
            at = np.flatnonzero((counts[i] > 0) & (shares[i] > of_lang))
            value = _gap(shares[i][at], of_lang[at])
            for k in np.lexsort((order[at], -value))[:top]:
                out.append((lang, name, "term", words[at[k]], int(value[k])))
    return pd.DataFrame(out, columns=columns)


def source_divergences(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how each source's word use differs.

    Part ``pair`` holds every other source of the language with the summed gap
    between the two sources' term shares; part ``term`` the ``top`` terms that
    the source uses more than its language does.  Terms are runs of letters and
    non-ASCII characters, A-Z in lower case; a language keeps those in at least
    ``min_docs`` of its documents.  NULL counts as ''; a source without terms is
    still compared; repeated rows count each; an empty table gives no rows.
    Other columns are ignored.  Ranks go by value, then by the item's bytes.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    texts = docs.select(*[F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")])
    partial = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = scratch.save(partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")

    terms = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    terms = scratch.save(terms.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = scratch.save(groups.fillna(0, ["total", "kept"]), "groups")

    # A shard holds a part of a language's terms and all its sources: so many cells at most, on average.
    size = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = max(1, -(-size // SHARD_CELLS))
    left = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    right = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = left.groupBy("lang", "shard").cogroup(right.groupBy("lang", "shard")).applyInPandas(
        lambda t, s: _compare(t, s, top), "lang string, source string, part string, item string, value long"
    )
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
