"""Pack tokenised documents into as few fixed-length sequences as possible.

``token_pieces`` turns texts into token ids and cuts only documents that
exceed a sequence.  ``pack_pieces`` spreads the pieces evenly over groups of
bounded size; each group starts from a best fit and then runs a local search
that exchanges pieces between underfull sequences until some are empty.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.llm.scratch import Scratch

END_OF_DOCUMENT = b"\0\0\0\0"
PUNCTUATION = string.punctuation.encode()
CACHED_WORDS = 300_000


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE spells every byte as a printable character: printable
    Latin-1 bytes as themselves, the others as the code points from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokens(dict):
    """Little-endian 32-bit ids of each word, encoded when first seen.

    The tokenizer drops white space and never joins tokens across it, so a
    text's ids are its words' ids in a row.  Plain words go straight to the
    BPE model; everything else takes the tokenizer's full path.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._encode(word)
        return ids

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha():
            low = text.lower()
            if low == text and unicodedata.is_normalized("NFC", text):
                spelled = text if text.isascii() else word.decode("latin-1").translate(self.letters)
                return np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
            if text.isascii():
                return self[low.encode()]
        else:
            stem = word.rstrip(PUNCTUATION)
            # (some letters are a letter and a mark in lower case, which may join the punctuation)
            if stem and len(stem) < len(word) and (letters := stem.decode("utf-8", "replace")).isalpha() and letters.lower().isalpha():
                return self[stem] + self[word[len(stem) :]]
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_path: str, max_tokens: int) -> Iterator[pa.RecordBatch]:
    tokens = WordTokens(tokenizer_path)
    width = 4 * max_tokens
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            out: list[tuple[int, int, int, int, bytes]] = []
            for i, text in enumerate(rows.column(1)):
                words = (text.as_py() or "").encode().split()
                ids = b"".join(map(tokens.__getitem__, words)) + END_OF_DOCUMENT
                for piece, start in enumerate(range(0, len(ids), width)):
                    part = ids[start : start + width]
                    out.append((i, piece, start // 4, len(part) // 4, part))
            row, piece, start, length, ids = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048) -> DataFrame:
    """Token ids of every document, ended by id 0, in pieces of at most ``max_tokens``.

    Returns doc_id, piece (from 0), start (the document's ids before the
    piece), length and ids (little-endian unsigned 32-bit).  A NULL or empty
    text is its end id alone; repeated rows each give their pieces; other
    columns of ``docs`` are ignored.  The tokenizer file must be readable on
    every executor.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = T.StructType([
        rows.schema["doc_id"],
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])
    return rows.mapInArrow(partial(_cut, tokenizer_path=tokenizer_path, max_tokens=max_tokens), schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin that takes it."""
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # rooms: bit r is set when some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, count = capacity, count, count + 1
        bins[i] = b
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int, patience: int = 50) -> np.ndarray:
    """Local search between underfull bins; returns the new bin of each item.

    The least filled bin gives tokens to fuller ones: it moves an item, or
    exchanges one or two of its items for a shorter one.  Each step raises the
    sum of squared fills, so the search ends.  It stops when the number of
    bins reaches its lower bound or ``patience`` bins in a row weren't
    emptied.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    used, failed, closed = int((fill > 0).sum()), 0, np.zeros(len(fill), bool)  # closed: nothing left to give
    while used > least and failed < patience:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity) & ~closed)
        if len(open_bins) < 2:
            break
        donor = open_bins[np.argmin(fill[open_bins])]
        moved = False
        while fill[donor]:
            own = np.flatnonzero(bins == donor)
            # an item of length 0 stands for "nothing comes back": a plain move
            others = np.flatnonzero((fill[bins] < capacity) & (bins != donor) & (fill[bins] >= fill[donor]))
            back = np.concatenate([lengths[others], np.zeros(len(fill), np.int64)])
            into = np.concatenate([bins[others], np.arange(len(fill))])
            room = np.where((fill[into] > 0) & (into != donor) & (fill[into] >= fill[donor]), capacity - fill[into], 0)
            # Only lengths count: for a total to give, the shortest item back whose bin has room for the rest.
            reach = np.zeros(capacity + 1, np.int64)
            np.maximum.at(reach, back, back + room)
            reach = np.maximum.accumulate(reach)
            own = own[np.argsort(lengths[own], kind="stable")]
            size, first, count = np.unique(lengths[own], return_index=True, return_counts=True)
            i, j = np.triu_indices(len(size))
            i, j = (x[(i < j) | (count[i] > 1)] for x in (i, j))
            total = np.concatenate([size, size[i] + size[j]])
            shortest = np.searchsorted(reach, total)
            best = int(np.argmax(total - shortest))
            gain = int(total[best] - shortest[best])
            if gain <= 0:
                break
            k = int(np.argmax(np.where(back == shortest[best], room, -1)))
            pair = best - len(size)
            given = [own[first[best]]] if pair < 0 else [own[first[i[pair]]], own[first[j[pair]] + (i[pair] == j[pair])]]
            bins[given] = into[k]
            if k < len(others):
                bins[others[k]] = donor
            fill[into[k]] += gain
            fill[donor] -= gain
            closed[:], moved = False, True
        if fill[donor]:
            closed[donor], failed = not moved, failed + 1
        else:
            used, failed = used - 1, 0
    return bins


def _pack_group(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values("_row")  # a repeated task gives the same places
    lengths = rows["length"].to_numpy(np.int64)
    bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    rows, bins, lengths = rows.iloc[order], bins[order], lengths[order]
    before = np.cumsum(lengths) - lengths
    first = np.searchsorted(bins, bins)
    group = rows["_group"].to_numpy(np.int64)
    return rows[["_row"]].assign(sequence_id=(group << 32) + bins, offset=before - before[first])


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 20_000) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` between 1 and ``capacity``; its other columns
    come along.  Adds sequence_id (unique, not gapless) and offset (tokens
    before the piece in its sequence).  Pieces are dealt evenly over groups of
    about ``group_rows`` whatever their keys are, so no value is hot; a group
    leaves about one sequence partly filled.  Groups hold lengths only, so the
    other columns may be large.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    stored = scratch.save(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-stored.count() // group_rows))
    dealt = stored.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    places = dealt.groupBy("_group").applyInPandas(lambda rows: _pack_group(rows, capacity), "_row long, sequence_id long, offset long")
    return stored.join(places.hint("merge"), "_row").drop("_row")
