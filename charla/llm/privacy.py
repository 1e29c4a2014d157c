"""Find personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  The corpus then
tells which words disclose one of these values: a word counts as disclosing
when most documents that have it have that value right beside it, in several
different contexts.  Such words are generalised to their kind, or removed when
they point to the value almost every time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charla.llm.joins import join_groups
from charla.llm.scratch import Scratch
from charla.llm.words import blocks, find_words, lower_ascii, word_hashes

KINDS = ("email", "ip", "card", "phone")
NEAR_WORDS = 5
FILTER_BITS = 22
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Each pattern starts where no shorter start could match, so that long runs cost one look.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for found in _AT_DOMAIN.finditer(text):
        start = at = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = found.end()
            yield start, done


def _passes_luhn(digits: str) -> bool:
    own = sum(map(int, digits[-1::-2]))
    return (own + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def private_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value, by kind, then by start; ends are exclusive."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = _NOT_DIGIT.sub("", found[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def _texts_and_words(batches: Iterator[pa.RecordBatch]):
    """Blocks of rows with their texts and, for all words: place in bytes, hash, and each row's first word."""
    for rows, data, offsets in blocks(batches):
        starts, ends, first = find_words(data, offsets)
        texts = [t or "" for t in rows.column(rows.schema.get_field_index("text")).to_pylist()]
        yield rows, texts, data, offsets, starts, ends, first, word_hashes(lower_ascii(data), starts, ends).view(np.int64)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents a word has (value NULL), and documents that have it near a value, by context."""
    for rows, texts, data, offsets, starts, ends, first, words in _texts_and_words(batches):
        row = np.repeat(np.arange(rows.num_rows), np.diff(first))
        order = np.lexsort((words, row))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (row[order][1:] != row[order][:-1])
        found, docs = np.unique(words[order][new], return_counts=True)
        near: list[tuple[str, int, int]] = []
        for i, text in enumerate(texts):
            spans = private_spans(text)
            if not spans:
                continue
            places = np.append(np.flatnonzero((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80), offsets[i + 1] - offsets[i]) + offsets[i]
            inside = [(int(np.searchsorted(ends, places[a], "right")), int(np.searchsorted(starts, places[b], "left"))) for _, a, b in spans]
            private = {w for a, b in inside for w in range(a, b)}
            seen: set[tuple[str, int]] = set()
            for (kind, a, b), (low, high) in zip(spans, inside):
                around = [w for w in (*range(max(first[i], low - NEAR_WORDS), low), *range(high, min(first[i + 1], high + NEAR_WORDS))) if w not in private]
                context = hash(tuple(words[around].tolist()))
                value = f"{kind}:{text[a:b].lower()}"
                for word in {int(words[w]) for w in around}:
                    if (value, word) not in seen:
                        seen.add((value, word))
                        near.append((value, word, context))
        value, word, context = zip(*near) if near else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([None] * len(found) + list(value), pa.string()),
                pa.array(np.concatenate([found, np.array(word, np.int64)])),
                pa.array(np.concatenate([np.zeros(len(found), np.int64), np.array(context, np.int64)])),
                pa.array(np.concatenate([docs, np.ones(len(near), np.int64)])),
            ],
            ["value", "word", "context", "docs"],
        )


def disclosing_words(docs: DataFrame, scratch: Scratch, share: float, contexts: int) -> DataFrame:
    """Words (as hashes) with the largest ``share`` of their documents that have one value beside them."""
    found = scratch.save(docs.select("text").mapInArrow(_evidence, "value string, word long, context long, docs long"), "evidence")
    near = found.where("value is not null").groupBy("value", "word", "context").agg(F.sum("docs").alias("docs"))
    near = near.groupBy("value", "word").agg(F.count(F.lit(1)).alias("contexts"), F.sum("docs").alias("near")).where(F.col("contexts") >= contexts)
    every = found.where("value is null").groupBy("word").agg(F.sum("docs").alias("docs"))
    strongest = near.groupBy("word").agg(F.max("near").alias("near")).join(every, "word")
    return strongest.select("word", "docs", (F.col("near") / F.col("docs")).alias("share")).where(F.col("share") >= share)


def _find(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Every row's values, and its words that pass the filter of disclosing ones."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    maybe = pa.list_(pa.struct([("word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
    for rows, texts, data, offsets, starts, ends, first, words in _texts_and_words(batches):
        hits: list[list[dict]] = [[] for _ in texts]
        at = np.flatnonzero(wanted[words & ((1 << FILTER_BITS) - 1)])
        if len(at):
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            row = np.searchsorted(first, at, "right") - 1
            base = chars[offsets[row]]
            for i, word, a, b in zip(row.tolist(), words[at].tolist(), (chars[starts[at]] - base).tolist(), (chars[ends[at]] - base).tolist()):
                hits[i].append({"word": word, "start": a, "end": b})
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in private_spans(t)] for t in texts]
        columns = [rows.column(0), pa.array(spans, kind), pa.array(hits, maybe)]
        yield pa.RecordBatch.from_arrays(columns + ([pa.array(texts, pa.string())] if with_text else []), ["doc_id", "spans", "hits"] + ["text"] * with_text)


def find_private_data(docs: DataFrame, share: float = 0.5, remove: float = 0.9, contexts: int = 3, with_text: bool = False) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in characters) of every row.

    Kinds are email, ip, card and phone, then ``term`` and ``secret_term``:
    words with ``share`` (``remove``) or more of their documents beside one
    value, in ``contexts`` or more different contexts.  A disclosing word that
    overlaps a value is part of it.  NULL and empty texts have no spans;
    repeated rows count and come back each; other columns are ignored.
    ``with_text`` adds the text, NULL as ''.
    """
    scratch = Scratch(docs.sparkSession, "privacy")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    words = scratch.save(disclosing_words(rows, scratch, share, contexts), "disclosing")
    # The filter has a fixed size, whatever the number of words; the join below is exact.
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[r[0] for r in words.select(F.col("word").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))).distinct().toLocalIterator()]] = True
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    hit = "array<struct<word:bigint,start:int,end:int>>"
    fields = f"doc_id {doc_id}, spans {SPANS}, hits {hit}" + (", text string" if with_text else "")
    found = rows.mapInArrow(partial(_find, wanted=wanted, with_text=with_text), fields)
    if not wanted.any():
        return found.drop("hits")

    found = scratch.save(found.withColumn("row", F.monotonically_increasing_id()), "found")
    hits = found.select("row", F.explode("hits").alias("h")).select("row", "h.word", "h.start", "h.end")
    terms = join_groups(hits, words, ["word"], "docs", hits.count())
    kind = F.when(F.col("share") >= remove, F.lit("secret_term")).otherwise(F.lit("term"))
    terms = terms.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(kind.alias("kind"), "start", "end"))).alias("terms"))
    added = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    merged = F.concat("spans", F.coalesce(added, F.array().cast(SPANS)))
    ordered = F.concat(*[of_kind(merged, kind) for kind in (*KINDS, "term", "secret_term")])
    return found.join(terms, "row", "left").select("doc_id", ordered.alias("spans"), *["text"] * with_text)


def _sanitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            parts, done = [], 0
            for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if span["end"] > done:
                    parts.append(text[done : span["start"]])
                    word = text[span["start"] : span["end"]]
                    general = "[number]" if word[:1].isdigit() else "[name]" if word[:1].isupper() else "[word]"
                    parts.append({"term": general, "secret_term": ""}.get(span["kind"], f"[{span['kind']}]"))
                    done = span["end"]
            out.append("".join(parts) + text[done:])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["doc_id", "text"])


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """doc_id and the text with values as their kind, disclosing words general or gone.

    ``options`` are those of ``find_private_data``.
    """
    found = find_private_data(docs, with_text=True, **options).select("doc_id", "text", "spans")
    return found.mapInArrow(_sanitise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string")
