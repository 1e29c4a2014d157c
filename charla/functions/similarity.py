"""Near-duplicate tests between messages of one conversation.

The measure is ``difflib.SequenceMatcher(None, a, b).ratio()`` with the
earlier message as ``a``: ``2M / (|a| + |b|)`` where M counts characters in
matching blocks (with difflib's automatic junk heuristic for ``b`` of 200 or
more characters).  Spark has no such function, so these are Arrow-batched
pandas UDFs over one conversation's message array; each call only compares
messages inside one conversation and stops at the first hit it needs.  An
index on length and character counts leaves out the pairs that can't reach the
threshold, so a day with thousands of messages isn't compared pair by pair.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left, bisect_right
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors need not have this package installed: the UDFs below ship with
# the helpers of this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ratio(a: str, b: str) -> float:
    """Similarity of ``a`` (earlier) and ``b``; 0.0 when either is empty."""
    if not a or not b:
        return 0.0
    return SequenceMatcher(None, a, b).ratio()


class _Later:
    """A later message, to compare earlier ones with."""

    def __init__(self, text: str):
        self.text, self.places, self.matcher = text, {}, None

    def _shared(self, earlier: str) -> int:
        """Number of characters that both texts have, in any order: no common subsequence is longer."""
        return sum(min(earlier.count(char), self.text.count(char)) for char in set(earlier))

    def _common(self, earlier: str) -> int:
        """Length of the longest common subsequence, with one bit for each character of this text.

        The matching blocks of the ratio form such a subsequence, so they are never longer.
        """
        if not self.places:
            for i, char in enumerate(self.text):
                self.places[char] = self.places.get(char, 0) | 1 << i
        every = (1 << len(self.text)) - 1
        free = every
        for char in earlier:
            hits = free & self.places.get(char, 0)
            if hits:
                free = (free + hits) | (free - hits)
        return len(self.text) - (free & every).bit_count()

    def ratio(self, earlier: str, threshold: float) -> float | None:
        """The ratio if it reaches ``threshold``."""
        if earlier == self.text:
            return 1.0 if threshold <= 1.0 else None
        total, shorter = len(earlier) + len(self.text), min(len(earlier), len(self.text))
        # Each bound is closer than the one before it, and takes longer.
        if (
            2.0 * shorter / total < threshold
            or 2.0 * self._shared(earlier) / total < threshold
            or 2.0 * self._common(earlier) / total < threshold
        ):
            return None
        self.matcher = self.matcher or SequenceMatcher(None, "", self.text)
        self.matcher.set_seq1(earlier)
        r = self.matcher.ratio()
        return r if r >= threshold else None


# Characters are counted in this many classes; texts can't share more characters
# than their classes do, so the bound holds for any alphabet.
CHARACTER_CLASSES = 64
# So few texts are compared at once, without counting characters.
FEW_TEXTS = 12


class SimilarityIndex:
    """Finds the added texts that may have a ratio of ``threshold`` or more to a given one.

    Texts are known by their position in ``texts``.  Those of a fitting length
    are one slice of a list in order of length; their character counts then
    bound the ratio from above.
    """

    def __init__(self, texts: list[str], threshold: float):
        self.threshold, self.texts = threshold, texts
        self.sizes = [len(t) for t in texts]
        self.counts = None
        self.lengths: list[int] = []
        self.positions: list[int] = []

    def add(self, i: int) -> None:
        place = bisect_right(self.lengths, self.sizes[i])
        self.lengths.insert(place, self.sizes[i])
        self.positions.insert(place, i)

    def remove(self, i: int) -> None:
        place = self.positions.index(i, bisect_left(self.lengths, self.sizes[i]))
        del self.lengths[place], self.positions[place]

    def _count(self) -> None:
        self.counts = np.zeros((len(self.texts), CHARACTER_CLASSES), dtype=np.int32)
        for i, text in enumerate(self.texts):
            points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            self.counts[i] = np.bincount(points % CHARACTER_CLASSES, minlength=CHARACTER_CLASSES)

    def candidates(self, j: int) -> list[int]:
        """Positions of the added texts that may be similar to text ``j``, in order."""
        reach = (2 - self.threshold) / self.threshold
        first = bisect_left(self.lengths, math.floor(self.sizes[j] / reach))
        last = bisect_right(self.lengths, math.ceil(self.sizes[j] * reach))
        if last - first <= FEW_TEXTS:
            return sorted(self.positions[first:last])
        if self.counts is None:
            self._count()
        near = np.array(self.positions[first:last], dtype=np.int64)
        shared = np.minimum(self.counts[near], self.counts[j]).sum(axis=1)
        total = np.array(self.lengths[first:last], dtype=np.int64) + self.sizes[j]
        return sorted(near[2.0 * shared / total >= self.threshold].tolist())


def any_later_similar(texts, min_len: int, threshold: float) -> bool:
    """True when some text of ``min_len`` or more characters is similar to a later one.

    A text that recurs verbatim has ratio 1.0, so repeats are found by a set
    lookup before any pair is compared.
    """
    items = [t or "" for t in texts]
    seen = set()
    for t in items:
        if t in seen:
            return True
        if len(t) >= min_len:
            seen.add(t)
    index = SimilarityIndex(items, threshold)
    for j, b in enumerate(items):
        if not b:
            continue
        near = index.candidates(j)
        later = _Later(b) if near else None
        if any(later.ratio(items[i], threshold) is not None for i in near):
            return True
        if len(b) >= min_len:
            index.add(j)
    return False


def any_next_similar(texts, min_len_exclusive: int, threshold: float) -> bool:
    """True when a text longer than ``min_len_exclusive`` is similar to the next one."""
    items = [t or "" for t in texts]
    for i in range(len(items) - 1):
        a, b = items[i], items[i + 1]
        if len(a) <= min_len_exclusive or not b:
            continue
        if a == b:
            return True
        if _Later(b).ratio(a, threshold) is not None:
            return True
    return False


def first_later_similar(roles, texts, threshold: float) -> list[dict]:
    """For each message, the first later message of the same role that is similar.

    Later messages are visited in order and each is compared with the earlier
    messages of its role that have no match yet and may be similar, so the
    first hit of a message is its smallest later position.  A verbatim repeat
    has ratio 1.0 without a comparison.
    """
    items = [t or "" for t in texts]
    open_by_role = {role: SimilarityIndex(items, threshold) for role in ("user", "assistant")}
    found = {}
    for j, (role, b) in enumerate(zip(roles, items)):
        if role not in open_by_role or not b:
            continue
        waiting = open_by_role[role]
        near = waiting.candidates(j)
        later = _Later(b) if near else None
        for i in near:
            r = later.ratio(items[i], threshold)
            if r is not None:
                found[i] = (j, r)
                waiting.remove(i)
        waiting.add(j)
    return [
        {"position": i, "similar_position": j, "ratio": float(r)}
        for i, (j, r) in sorted(found.items())
    ]


def repeat_loop(texts: Column, min_len: int = 8, threshold: float = 0.82) -> Column:
    """Column: some message of ``min_len``+ characters recurs nearly verbatim later."""

    @F.pandas_udf(T.BooleanType())
    def _udf(batch: pd.Series) -> pd.Series:
        return batch.map(lambda xs: any_later_similar(xs if xs is not None else [], min_len, threshold))

    return _udf(texts)


def next_repeat(texts: Column, min_len_exclusive: int = 40, threshold: float = 0.75) -> Column:
    """Column: a message longer than ``min_len_exclusive`` recurs in the next one."""

    @F.pandas_udf(T.BooleanType())
    def _udf(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda xs: any_next_similar(xs if xs is not None else [], min_len_exclusive, threshold)
        )

    return _udf(texts)


SIMILAR_PAIRS = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("similar_position", T.IntegerType()),
            T.StructField("ratio", T.DoubleType()),
        ]
    )
)


def similar_pairs(roles: Column, texts: Column, threshold: float = 0.82) -> Column:
    """Column: (position, similar_position, ratio) for each message with a later match."""

    @F.pandas_udf(SIMILAR_PAIRS)
    def _udf(role_batch: pd.Series, text_batch: pd.Series) -> pd.Series:
        out = [
            first_later_similar(rs if rs is not None else [], ts if ts is not None else [], threshold)
            for rs, ts in zip(role_batch, text_batch)
        ]
        return pd.Series(out)

    return _udf(roles, texts)
