"""Text expressions evaluated inside the JVM (no Python per row)."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: Java's (?U)\s plus the
# information separators U+001C..U+001F.
WHITESPACE_CLASS = r"(?U)[\s\x{1c}-\x{1f}]"
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# A word edge: not next to a letter, digit or underscore (Unicode aware).
_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"


def expand_words(pattern: str) -> str:
    """Replace the {WORD}/{END} markers of a lexicon entry by word edges."""
    return pattern.replace("{WORD}", _WORD_START).replace("{END}", _WORD_END)


def _first_letters(pattern: str) -> set[str | None]:
    """The letters that a match can start with; None stands for anything else."""
    flat, before = pattern, None
    while flat != before:  # a group may hold alternatives of its own
        flat, before = re.sub(r"\((?:[^()\\]|\\.)*\)", "\0", flat), flat
    starts = [re.match(r"(?:\{WORD\})?([^\W\d_])(?![?*{])", branch) for branch in flat.split("|")]
    return {start and start[1] for start in starts}


def any_regex(patterns: Iterable[str]) -> str:
    """One alternation regex of several lexicon regexes.

    Where each starts with a known letter, these letters are tested first: most
    places in a text then fail at once, not pattern by pattern.
    """
    patterns = list(patterns)
    either = "|".join(f"(?:{expand_words(p)})" for p in patterns)
    letters = set().union(*map(_first_letters, patterns))
    return either if None in letters else f"(?=[{''.join(sorted(letters))}])(?:{either})"


def any_substring(phrases: Iterable[str]) -> str:
    """One alternation regex that finds any of several literal phrases."""
    return any_regex(re.escape(p) for p in phrases)


def matches(col: Column, pattern: str) -> Column:
    """Null-safe unanchored regex search: NULL text never matches."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def strip_ws(col: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(
        col, rf"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", ""
    )


def normalize(col: Column) -> Column:
    """Lower-case, strip and collapse inner white-space runs to one space.

    Accents and punctuation stay.  This is the text the breakdown and
    sentiment rules read.
    """
    return F.trim(F.regexp_replace(F.lower(col), WHITESPACE_RUN, " "))


def _decode_round(text: Column) -> Column:
    """One strict round of percent-decoding.

    ``+`` and a ``%`` without two hex digits stay literal; a round whose bytes
    are not valid UTF-8 is discarded (the text is returned unchanged).
    Invalid bytes show up as extra U+FFFD characters in Java's decoder, so a
    round is valid when it adds no U+FFFD beyond the encoded ones.
    """
    protected = F.regexp_replace(
        F.regexp_replace(text, r"\+", "%2B"), r"%(?![0-9A-Fa-f]{2})", "%25"
    )
    decoded = F.try_url_decode(protected)
    replacement = "�"
    before = F.regexp_count(text, F.lit(replacement)) + F.regexp_count(
        text, F.lit(r"%(?i:ef)%(?i:bf)%(?i:bd)")
    )
    after = F.regexp_count(decoded, F.lit(replacement))
    return F.when(
        text.rlike(r"%[0-9A-Fa-f]{2}") & decoded.isNotNull() & (after <= before),
        decoded,
    ).otherwise(text)


def percent_decode(col: Column, rounds: int = 3) -> Column:
    """Repair percent-encoded text with up to ``rounds`` strict decoding rounds.

    A failed round keeps the previous text; since decoding a fixed point gives
    the same text, applying the round a fixed number of times equals stopping
    at the first failure or no-op.
    """
    seeds = F.sequence(F.lit(1), F.lit(rounds))
    return F.when(
        col.contains("%"),
        F.aggregate(seeds, col, lambda acc, _: _decode_round(acc)),
    ).otherwise(col)


def as_column(value: Column | str) -> Column:
    """A column from a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value
