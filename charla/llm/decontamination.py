"""Find passages of benchmark items in documents, also with some edits.

By the q-gram lemma a text of m characters and a copy with k edits share at
least m + 1 - (k + 1) * q runs of q characters, and their positions lie on
diagonals at most k apart.  Shared runs are therefore counted in overlapping
bands of diagonals; only regions that reach the bound are aligned, in a band
of the same width.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.words import blocks, lower_ascii, mix

GRAM = 12
ITEMS_PER_BLOCK = 2_000
BYTES_PER_BLOCK = 8 << 20
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A-Z in lower case and white space as single spaces: (bytes, offsets, place of each byte in ``data``)."""
    space = _SPACES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    place = np.flatnonzero(keep)
    text = lower_ascii(data)
    text[space] = 0x20
    return text[place], np.searchsorted(place, offsets), place


def _grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit code of the GRAM bytes from each position on."""
    if len(text) < GRAM:
        return np.zeros(0, np.uint64)
    text = np.ascontiguousarray(text)
    eight = np.ndarray(len(text) - 7, "<u8", buffer=text, strides=(1,))
    tail = eight[GRAM - 8 :]
    return mix(eight[: len(tail)]) ^ tail


class Items:
    """The runs of one block of benchmark items, sorted for lookup."""

    def __init__(self, texts: list[str], edit_share: float):
        self.texts, self.edits, self.bounds = [], [], []
        codes, item, place = [], [], []
        for i, text in enumerate(texts):
            raw = np.frombuffer((text or "").strip().encode(), np.uint8)
            text = _normalise(raw, np.array([0, len(raw)]))[0]
            # no more edits than runs can still prove
            edits = min(int(edit_share * len(text)), max(0, len(text) // GRAM - 1))
            self.texts.append(text)
            self.edits.append(edits)
            self.bounds.append(max(1, len(text) + 1 - (edits + 1) * GRAM))
            codes.append(_grams(text))
            item.append(np.full(len(codes[-1]), i))
            place.append(np.arange(len(codes[-1])))
        self.edits, self.bounds = np.array(self.edits), np.array(self.bounds)
        codes, item, place = np.concatenate(codes), np.concatenate(item), np.concatenate(place)
        order = np.argsort(codes, kind="stable")
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))
        self.item, self.place = item[order], place[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.codes >> np.uint64(42)] = True


def edits_between(item: np.ndarray, text: np.ndarray, slack: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` on diagonals 0 to ``slack``."""
    across = np.arange(slack + 1)
    padded = np.full(len(item) + slack, 0, np.int64)
    padded[: len(text)] = text[: len(padded)]
    cost = np.zeros(slack + 1, np.int64)
    for i, byte in enumerate(item):
        new = cost + (padded[i : i + slack + 1] != byte)
        np.minimum(new[:-1], cost[1:] + 1, out=new[:-1])
        cost = np.minimum.accumulate(new - across) + across
    return int(cost.min())


def _find(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in blocks(batches):
        text, starts, place = _normalise(data, offsets)
        codes = _grams(text)
        at = np.flatnonzero(items.seen[codes >> np.uint64(42)])
        near = np.searchsorted(items.codes, codes[at])
        near[near == len(items.codes)] = 0
        hit = items.codes[near] == codes[at] if len(items.codes) else np.zeros(0, bool)
        at, near = at[hit], near[hit]
        doc = np.searchsorted(starts, at, "right") - 1
        inside = at + GRAM <= starts[doc + 1]
        at, near, doc = at[inside], near[inside], doc[inside]
        # every item position of each run
        count = items.first[near + 1] - items.first[near]
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(items.first[near], count)
        at, doc, item = np.repeat(at, count), np.repeat(doc, count), items.item[entry]
        diagonal = at - starts[doc] - items.place[entry] + len(max(items.texts, key=len, default=b""))
        width = items.edits[item] + 1
        # bands are 2 * width wide and start every width: each diagonal lies in two of them
        band = np.concatenate([diagonal // width, diagonal // width - 1])
        doc, item, at = (np.concatenate([x, x]) for x in (doc, item, at - items.place[entry]))
        order = np.lexsort((band, item, doc))
        doc, item, band, at = doc[order], item[order], band[order], at[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
        heads = np.flatnonzero(new)
        shared = np.diff(np.append(heads, len(doc)))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for h in heads[shared >= items.bounds[item[heads]]] if len(heads) else []:
            d, i = int(doc[h]), int(item[h])
            edits = int(items.edits[i])
            low = int(at[h]) - 2 * edits - 1
            wanted = items.texts[i]
            # room on both sides for the drift of the diagonals, also where the document begins
            region = text[max(int(starts[d]), low) : min(int(starts[d + 1]), int(at[h]) + len(wanted) + 3 * edits + 2)]
            region = np.concatenate([np.zeros(max(0, int(starts[d]) - low), np.uint8), region])
            exact = region.tobytes().find(wanted.tobytes())
            if exact >= 0:
                best = (0, low + exact)
            else:
                best = (edits_between(wanted, region, 4 * edits + 2), max(int(starts[d]), int(at[h])))
            if best[0] <= edits and best < found.get((d, i), (edits + 1, 0)):
                found[d, i] = best
        if found:
            keys = np.array(list(found))
            values = np.array(list(found.values()))
            begin = place[values[:, 1]] - offsets[keys[:, 0]]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(keys[:, 0])), pa.array(keys[:, 1], pa.int32()), pa.array(values[:, 0], pa.int32()), pa.array(begin, pa.int64())],
                ["doc_id", "item", "edits", "begin"],
            )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07) -> DataFrame:
    """(doc_id, item_id, edits, begin) for every benchmark item found whole in a document.

    Letter case A-Z and the amount of white space don't count.  An item of m
    bytes may differ by ``edit_share`` * m edits, and by fewer if it is so
    short that the q-gram bound would prove nothing; items under GRAM bytes
    say too little and are left out.  edits is the smallest number found and
    begin the byte where the passage starts (within the edits).  NULL texts
    have no matches; repeated rows each match.

    The benchmark is the query set: it is read in blocks of bounded size, and
    each block is held against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_blocks = max(-(-count // ITEMS_PER_BLOCK), -(-size // BYTES_PER_BLOCK), 1)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"]]).add("item", T.IntegerType()).add("edits", T.IntegerType()).add("begin", T.LongType())
    result = None
    for k in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], T.StructType().add("item", T.IntegerType()).add("item_id", items.schema["item_id"].dataType))
        found = rows.mapInArrow(partial(_find, items=Items([r["text"] for r in block], edit_share)), schema) if block else spark.createDataFrame([], schema)
        found = found.join(F.broadcast(names), "item").select("doc_id", "item_id", "edits", "begin")
        result = found if result is None else result.unionAll(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.07) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without a doc_id can't be named and stay."""
    found = find_benchmark_passages(docs, benchmark, edit_share).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
