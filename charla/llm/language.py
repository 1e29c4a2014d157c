"""The language of web pages from several kinds of evidence.

The text gives a likelihood for each language.  What a page declares in its
markup and the suffix of its address are weighed by how often they come with
each language in the whole table, and the host gives the prior: its pages'
languages, smoothed towards those of its domain, and these towards the
table's.  All these counts are grouped sums of what the texts alone suggest,
without the page's own share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.extraction import OUTSIDE, OUTSIDE_TAGS
from charla.llm.markup import leaf_blocks
from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch
from charla.llm.words import blocks, lower_ascii

GRAM_BUCKETS = 1 << 15
# Neighbouring grams repeat each other's evidence; this is the weight of each.
GRAM_WEIGHT = 0.2
PRIOR_STRENGTH = 5.0
_DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?\s*([a-zA-Z]{2,3})\b""", re.I)
_OUTSIDE = {*OUTSIDE, *(f"<{t}>" for t in OUTSIDE_TAGS)} - {"header"}


@dataclass
class TextModel:
    """log P(gram | language) of hashed runs of three bytes."""

    languages: list[str]
    grams: np.ndarray  # (GRAM_BUCKETS, languages)

    def likelihoods(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log-likelihood of each text under each language."""
        codes, doc = text_grams(data, offsets)
        out = np.empty((len(offsets) - 1, len(self.languages)))
        for k, column in enumerate(self.grams.T):
            out[:, k] = np.bincount(doc, column[codes], len(out))
        return out


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every three bytes, A-Z in lower case."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = lower_ascii(data).astype(np.uint32)
    codes = ((text[:-2] | text[1:-1] << 8 | text[2:] << 16) * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = doc[:-2] == doc[2:]
    return codes[inside], doc[:-2][inside]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in blocks(batches):
        codes, doc = text_grams(data, offsets)
        names, place = np.unique(np.array(rows.column(0).to_pylist(), object).astype(str), return_inverse=True)
        key, count = np.unique(place[doc] * GRAM_BUCKETS + codes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(names[key // GRAM_BUCKETS].tolist(), pa.string()), pa.array(key % GRAM_BUCKETS), pa.array(count)], ["lang", "gram", "n"])


def train_text_model(docs: DataFrame, languages: list[str], sample_rows: int = 5_000) -> TextModel:
    """Gram frequencies of at most ``sample_rows`` texts labelled with one of ``languages``, drawn by a hash of doc_id."""
    labelled = docs.filter(F.col("lang").isin(languages) & F.col("doc_id").isNotNull())
    ids = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    drawn = labelled.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id").select("lang", F.col("text").cast("string"))
    counts = drawn.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    grams = np.zeros((GRAM_BUCKETS, len(languages)))
    grams[counts["gram"].to_numpy(np.int64), [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams += 0.5
    return TextModel(languages, np.log(grams / grams.sum(0)))


def _page_evidence(batches: Iterator[pa.RecordBatch], model: TextModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts, declared = [], []
            for html in rows.column(1).to_pylist():
                parts = leaf_blocks(html or "")
                own = [text for path, text in parts if not _OUTSIDE.intersection(path)] or [text for _, text in parts]
                texts.append("\n".join(own))
                found = _DECLARED.search(html or "")
                declared.append(found[1].lower() if found else None)
            raw = [t.encode() for t in texts]
            data = np.frombuffer(b"".join(raw), np.uint8)
            logs = GRAM_WEIGHT * model.likelihoods(data, np.concatenate([[0], np.cumsum([len(r) for r in raw])]))
            share = np.exp(logs - logs.max(1, keepdims=True))
            share /= share.sum(1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(declared, pa.string()), *map(pa.array, share.T.copy())], ["row", "declared", *(f"t{k}" for k in range(share.shape[1]))]
            )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """All rows of ``pages`` without html, with language, probability and text_language.

    text_language is what the text alone suggests.  A page without text, address
    or declaration is judged by what is left, at worst by the whole table's
    languages.  Existing columns of these names are replaced.
    """
    scratch = Scratch(pages.sparkSession, "language")
    ks = range(len(model.languages))
    row = F.struct(*[c for c in pages.columns if c not in ("html", "language", "probability", "text_language")]).alias("row")
    rows = pages.select(row, F.col("html").cast("string").alias("html"))
    schema = T.StructType([rows.schema["row"], T.StructField("declared", T.StringType())] + [T.StructField(f"t{k}", T.DoubleType()) for k in ks])
    host = F.lower(F.regexp_extract("row.url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    host = F.when(host != "", host)
    seen = rows.mapInArrow(partial(_page_evidence, model=model), schema)
    seen = scratch.save(seen.withColumns({"host": host, "domain": F.substring_index(host, ".", -2), "suffix": F.substring_index(host, ".", -1)}), "evidence")

    total_pages = seen.count()
    sums = seen.agg(*[F.coalesce(F.sum(f"t{k}"), F.lit(0.0)) for k in ks]).first()
    overall = [(n + 1) / (sum(sums) + len(ks)) for n in sums]
    for key in ("host", "domain", "suffix", "declared"):
        table = seen.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"t{k}").alias(f"{key}{k}") for k in ks])
        seen = join_groups(seen, table, [key], "n", total_pages, "left").drop("n")

    def others(key: str, k: int) -> Column:
        """Pages of language k with the same value, without this one."""
        return F.greatest(F.coalesce(F.col(f"{key}{k}") - F.col(f"t{k}"), F.lit(0.0)), F.lit(0.0))

    def smoothed(key: str, k: int, towards: Column) -> Column:
        total = sum((others(key, j) for j in ks), F.lit(0.0))
        return (others(key, k) + PRIOR_STRENGTH * towards) / (total + PRIOR_STRENGTH)

    def likelihood(key: str, k: int) -> Column:
        """P(value | language k) over P(value): how much the value speaks for the language."""
        return F.when(F.col(key).isNull(), F.lit(1.0)).otherwise(smoothed(key, k, F.lit(overall[k])) / overall[k])

    seen = seen.withColumns({f"p{k}": smoothed("host", k, smoothed("domain", k, F.lit(overall[k]))) for k in ks})
    seen = seen.withColumns({f"e{k}": likelihood("suffix", k) * likelihood("declared", k) for k in ks})
    seen = seen.withColumns({f"f{k}": (F.col(f"t{k}") + 1e-12) * F.col(f"p{k}") * F.col(f"e{k}") for k in ks})
    best = lambda c: F.array_max(F.array(*[F.struct(F.col(f"{c}{k}").alias("p"), F.lit(x).alias("x")) for k, x in enumerate(model.languages)]))
    total = sum((F.col(f"f{k}") for k in ks), F.lit(0.0))
    return seen.select("row.*", best("f")["x"].alias("language"), (best("f")["p"] / total).alias("probability"), best("t")["x"].alias("text_language"))
