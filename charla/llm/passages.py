"""Remove passages that an earlier document already has.

A window is ``window`` consecutive words of one document.  Windows are found
through super-k-mers: each window has a minimiser, the smallest hash among its
runs of ``SEED_WORDS`` words, and consecutive windows with the same minimiser
travel as one packed string to the minimiser's bucket.  Equal windows have
equal minimisers, so each bucket can sort and compare its windows by itself.

Equal packed strings are grouped first, so that a bucket compares each distinct
string once, however many copies it has.  A minimiser with too many distinct
strings is split by the words next to it: half of a window's other words lie on
one side of it, and windows can only be equal if those are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch
from charla.llm.words import blocks, find_words, span_hashes, word_hashes

SEED_WORDS = 8
BUCKET_ROWS = 10_000
KEY_STRINGS = 5_000


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` consecutive values is; the first of equal ones."""
    def lesser(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[a] <= values[b], a, b)

    at, span = np.arange(len(values)), 1
    while 2 * span <= width:
        at = lesser(at[:-span], at[span:])
        span *= 2
    rest = width - span
    return lesser(at[: len(at) - rest], at[rest:]) if rest else at


def super_kmers(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(document, first window, number of windows, minimiser's place in the first one, minimiser) of each run of windows.

    ``words`` has the hashes of all documents' words, ``first`` where each document starts.
    """
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none, none, none, none
    seeds = min(SEED_WORDS, window)
    at = np.arange(len(words) - seeds + 1)
    hashes = span_hashes(words, at, at + seeds)
    least = _least_places(hashes, window - seeds + 1)
    doc = np.searchsorted(first, np.arange(len(least)), "right") - 1
    at = np.flatnonzero(np.arange(len(least)) + window <= first[doc + 1])
    if not len(at):
        return none, none, none, none, none
    doc, least = doc[at], least[at]
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])
    heads = np.flatnonzero(new)
    doc, least = doc[heads], least[heads]
    return doc, at[heads] - first[doc], np.diff(np.append(heads, len(at))), least - at[heads], hashes[least].view(np.int64)


def _spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in blocks(batches):
        starts, ends, first = find_words(data, offsets)
        doc, start, count, core, least = super_kmers(word_hashes(data, starts, ends), first, window)
        ids, keys = (rows.column(i).take(pa.array(doc)) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [ids, keys, *(pa.array(c, pa.int32()) for c in (start, count, core)), pa.array(least, pa.int64())],
            ["doc_id", "text_key", "start", "count", "core", "minimiser"],
        )


def _pack(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the wanted super-k-mers out of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            out: list[tuple] = []
            for i, (text, spans) in enumerate(zip(rows.column(2), rows.column(3))):
                words = text.as_py().encode().split()
                for s in spans.as_py():
                    out.append((i, s["start"], s["minimiser"], s["core"], s["core"] + min(SEED_WORDS, window), b" ".join(words[s["start"] : s["start"] + s["count"] + window - 1])))
            row, start, least, begin, end, packed = zip(*out)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(row), rows.column(1).take(row), pa.array(start, pa.int32()), pa.array(least, pa.int64()), pa.array(begin, pa.int32()), pa.array(end, pa.int32()), pa.array(packed, pa.binary())],
                ["doc_id", "text_key", "start", "key", "core_begin", "core_end", "packed"],
            )


def split_by_next_words(words: list[bytes], begin: int, end: int, window: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """Part the windows of a string, which all hold its words ``begin`` to ``end``.

    Those that reach far enough to the left share more words there, the others
    to the right.  Yields (offset, begin, end, words) of the parts: the words
    from ``begin`` to ``end`` are in all windows of a part, and equal windows
    of different strings have them in common.
    """
    rest = window - (end - begin)
    left = (rest + 1) // 2
    last = len(words) - window
    turn = begin - left  # the last window that reaches so far to the left
    if turn >= 0:
        yield 0, begin - left, end, words[: min(last, turn) + window]
    if last > turn:
        offset = max(0, turn + 1)
        yield offset, begin - offset, end + rest - left + 1 - offset, words[offset:]


def _split(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for string, owner, begin, end, packed in zip(*(c.to_pylist() for c in batch.columns)):
            for offset, a, b, words in split_by_next_words(packed.split(), begin, end, window):
                key = int.from_bytes(blake2b(b" ".join(words[a:b]), digest_size=8).digest(), "big", signed=True)
                out.append((string, owner, offset, key, a, b, b" ".join(words)))
        kinds = [pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        columns = list(zip(*out)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["whole", "doc_id", "offset", "key", "core_begin", "core_end", "packed"])


def _windows(packed: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows in packed strings: string, place in it, and a number that equal windows share.

    Words are numbered, then spans of 2, 4, 8 ... words by sorting pairs of
    numbers, which compares whole windows exactly.
    """
    words = [p.split() for p in packed]
    lengths = np.array([len(w) for w in words])
    number: dict[bytes, int] = {}
    rank = np.array([number.setdefault(w, len(number)) for line in words for w in line], np.uint64)
    span = 1

    def joined(rank: np.ndarray, step: int) -> np.ndarray:
        pair = (rank[:-step] << np.uint64(32)) | rank[step:]
        return np.unique(pair, return_inverse=True)[1].astype(np.uint64)

    while 2 * span <= window:
        rank, span = joined(rank, span), 2 * span
    if window > span:
        rank = joined(rank, window - span)
    line = np.repeat(np.arange(len(packed)), lengths - window + 1)
    ends = np.cumsum(lengths)
    windows = lengths - window + 1
    place = np.arange(len(line)) - np.repeat(np.cumsum(windows) - windows, windows)
    return line, place, rank[(ends - lengths)[line] + place]


def _ranges(line: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive places: (line, first, last)."""
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (place[1:] != place[:-1] + 1)
    heads = np.flatnonzero(new)
    return line[heads], place[heads], place[np.append(heads[1:], len(line)) - 1] if len(line) else place


def _later_copies(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Word ranges of one bucket's strings that a string with a smaller owner also has."""
    line, place, same = _windows(rows["packed"].tolist(), window)
    ids = rows["owner"].to_numpy()[line]
    owner = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, same.astype(np.int64), ids)
    later = owner[same.astype(np.int64)] < ids
    line, begin, last = _ranges(line[later], place[later])
    return pd.DataFrame({"string": rows["string"].to_numpy()[line], "begin": begin, "end": last + window})


def earlier_ranges(rows: DataFrame, window: int, scratch: Scratch, level: int = 0) -> DataFrame:
    """``rows`` with ``cuts``: the word ranges of their strings whose windows a smaller doc_id has.

    Rows have doc_id, packed, its key, and core_begin and core_end: the words
    that all its windows share with every equal window of the key.
    """
    columns = [c for c in rows.columns if c not in ("packed", "key", "core_begin", "core_end")]
    digest = F.unhex(F.md5(F.concat("packed", F.col("key").cast("string").cast("binary"))))
    rows = scratch.save(rows.withColumn("string", digest), f"packed-{level}")
    strings = rows.groupBy("string", "key", "core_begin", "core_end", "packed").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    strings = scratch.save(strings, f"strings-{level}")

    keys = strings.groupBy("key").agg(F.count(F.lit(1)).alias("strings"))
    crowded = scratch.save(keys.where(F.col("strings") > KEY_STRINGS), f"crowded-{level}")
    total, n_crowded = strings.count(), crowded.count()
    calm = strings.join(crowded, "key", "left_anti") if n_crowded else strings
    bucket = F.pmod(F.xxhash64("key"), F.lit(max(1, -(-total // BUCKET_ROWS))))
    found = calm.select("string", "owner", "packed", bucket.alias("bucket")).groupBy("bucket").applyInPandas(
        lambda part: _later_copies(part, window), "string binary, begin int, end int"
    )
    if n_crowded:
        busy = join_groups(strings, crowded, ["key"], "strings", total).select("string", "owner", "core_begin", "core_end", "packed")
        parts = busy.mapInArrow(partial(_split, window=window), "whole binary, doc_id long, offset int, key long, core_begin int, core_end int, packed binary")
        parts = earlier_ranges(parts, window, scratch, level + 1).select("whole", "offset", F.explode("cuts").alias("c"))
        found = found.unionAll(parts.select("whole", F.col("c.begin") + F.col("offset"), F.col("c.end") + F.col("offset")))

    cuts = found.groupBy("string").agg(F.collect_list(F.struct("begin", "end")).alias("found"))
    words = F.size(F.split(F.col("packed").cast("string"), " "))
    facts = strings.select("string", "owner", "n", words.alias("words")).join(cuts, "string", "left")
    facts = facts.where("n > 1 or found is not null")
    rows = join_groups(rows.select(*columns, "string"), facts, ["string"], "n", rows.count())
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("words").alias("end")))
    return rows.select(*columns, F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("found")).alias("cuts")).where("cuts is not null")


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts, total, removed = [], [], []
            for text, cuts in zip(rows.column(1), rows.column(2)):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if cuts.is_valid:
                    kept, after = [], 0
                    for begin, end in sorted((c["begin"], c["end"]) for c in cuts.as_py()):
                        kept += words[after:begin]
                        after = max(after, end)
                    words = kept + words[after:]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, text (kept words joined by one space), n_words and n_removed of every row.

    A word goes if a window that covers it also starts in a document with a
    smaller doc_id; windows are judged on the input.  Words are runs outside
    ASCII white space.  NULL texts have no words.  Rows with one doc_id count
    as one document and never remove words from each other; rows without a
    doc_id keep all their words.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    known = rows.filter("doc_id is not null and text is not null")
    place = "doc_id long, text_key long"

    spans = scratch.save(known.mapInArrow(partial(_spans, window=window), f"{place}, start int, count int, core int, minimiser long"), "spans")
    shared = spans.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = shared.filter("low < high").select("minimiser", "n")
    wanted = join_groups(spans, shared, ["minimiser"], "n", spans.count()).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "count", "core", "minimiser")).alias("spans"))
    texts = known.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "spans")
    packed = texts.mapInArrow(partial(_pack, window=window), f"{place}, start int, key long, core_begin int, core_end int, packed binary")
    found = earlier_ranges(packed, window, scratch).select("doc_id", "text_key", "start", F.explode("cuts").alias("c"))
    span = F.struct((F.col("c.begin") + F.col("start")).alias("begin"), (F.col("c.end") + F.col("start")).alias("end"))
    cuts = found.groupBy("doc_id", "text_key").agg(F.collect_set(span).alias("cuts"))
    marked = rows.join(cuts, ["doc_id", "text_key"], "left").select("doc_id", "text", "cuts")
    return marked.mapInArrow(_keep_words, "doc_id long, text string, n_words long, n_removed long")
