"""Text functions against plain-Python statements of the same rules."""

import random
import re
from difflib import SequenceMatcher
from urllib.parse import unquote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from charla.functions import similarity
from charla.functions.similarity import any_later_similar, any_next_similar, first_later_similar, ratio
from charla.functions.text import any_regex, normalize, percent_decode
from charla.sources.writers import clean_name


# Texts in these tests are made up for the test.


def python_decode(text: str) -> str:
    for _ in range(3):
        if not re.search(r"%[0-9A-Fa-f]{2}", text):
            break
        try:
            new = unquote(text, errors="strict")
        except UnicodeDecodeError:
            break
        if new == text:
            break
        text = new
    return text


def _spark_decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(percent_decode(F.col("t"))).collect()]


def test_decode_examples(spark):
    given_ = ["a+b%20c", "5% a%20b", "a%FF%20b", "%25252520", "sin escapes", "%C3%B1and%C3%BA"]
    assert _spark_decode(spark, given_) == ["a+b c", "5% a b", "a%FF%20b", "%20", "sin escapes", "ñandú"]


_pieces = st.lists(
    st.sampled_from(["%", "%2", "%25", "%20", "%C3%B1", "%FF", "%EF%BF%BD", "+", "a", "ñ", "�", "%e2%82%ac", " "]),
    max_size=8,
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(_pieces, min_size=1, max_size=30))
def test_decode_matches_python(spark, values):
    assert _spark_decode(spark, values) == [python_decode(v) for v in values]


def test_normalize_unicode_whitespace(spark):
    df = spark.createDataFrame([("  Hola  MUNDO\x1c\tÁ  ",)], "t string")
    assert df.select(normalize(F.col("t"))).first()[0] == "hola mundo á"


def test_ratio_matches_difflib():
    pairs = [("tide", "diet"), ("diet", "tide"), ("abc", ""), ("x" * 250, "x" * 249 + "y")]
    for a, b in pairs:
        expected = SequenceMatcher(None, a, b).ratio() if a and b else 0.0
        assert ratio(a, b) == expected


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(alphabet="abc ", max_size=12), max_size=7))
def test_loops_match_brute_force(texts):
    brute_any = any(
        len(texts[i]) >= 8 and ratio(texts[i], texts[j]) >= 0.82
        for i in range(len(texts)) for j in range(i + 1, len(texts))
    )
    assert any_later_similar(texts, 8, 0.82) == brute_any
    brute_next = any(
        len(texts[i]) > 4 and ratio(texts[i], texts[i + 1]) >= 0.5 for i in range(len(texts) - 1)
    )
    assert any_next_similar(texts, 4, 0.5) == brute_next
    roles = ["user" if i % 2 else "assistant" for i in range(len(texts))]
    expected = []
    for i, t in enumerate(texts):
        for j in range(i + 1, len(texts)):
            if roles[j] == roles[i] and ratio(t, texts[j]) >= 0.82:
                expected.append((i, j))
                break
    assert [(p["position"], p["similar_position"]) for p in first_later_similar(roles, texts, 0.82)] == expected


def test_clean_name():
    assert clean_name("Año de envío (%)") == "Ano_de_envio_"
    assert clean_name(" Operador abre ") == "Operador_abre"
    assert clean_name("Evaluación IA (1-7)") == "Evaluacion_IA_17"


def test_the_index_leaves_out_no_similar_pair():
    rng = random.Random(11)
    stems = ["¿dónde está mi pedido 4411?", "necesito hablar con un ejecutivo", "配送状況を知りたい", "ok", "", "tu caso fue creado " * 12]
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(12)):
            text = list(rng.choice(stems))
            for _ in range(rng.randrange(6) if text else 0):
                text[rng.randrange(len(text))] = rng.choice("aé 9配")
            texts.append("".join(text))
        threshold = rng.choice([0.5, 0.82, 1.0])
        hits = [(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if texts[i] and ratio(texts[i], texts[j]) >= threshold]
        first = {i: min(j for a, j in hits if a == i) for i, _ in hits}
        got = first_later_similar(["user"] * len(texts), texts, threshold)
        assert {p["position"]: p["similar_position"] for p in got} == first
        assert any_later_similar(texts, 1, threshold) == bool(hits)


def test_long_days_compare_few_pairs_in_full(monkeypatch):
    rng = random.Random(5)
    # made-up tracking questions: alike in most characters, similar to few others
    texts = [f"estado de mi envío {rng.randrange(10**11, 10**12)}" for _ in range(150)]
    hits = [(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if ratio(texts[i], texts[j]) >= 0.82]
    compared = []

    class Counted(SequenceMatcher):
        def set_seq1(self, a):
            compared.append(a)
            super().set_seq1(a)

    monkeypatch.setattr(similarity, "SequenceMatcher", Counted)
    got = first_later_similar(["user"] * len(texts), texts, 0.82)
    assert {p["position"]: p["similar_position"] for p in got} == {i: min(j for a, j in hits if a == i) for i, _ in hits}
    assert len(compared) < 1500


def test_alternation_finds_what_its_patterns_find(spark):
    groups = [["no va", "(ya|te) di"], ["a?b", "cd"], ["p[eé]s|mal", "ot"], ["{WORD}si{END}", "gr(a|i(e|o))s"], ["^x", "y"]]
    texts = ["eso no va", "te di", "b", "xcd", "pés", "normal", "bot", "asi", "y si", "gros gries", "x", "ax", "", "zz"]
    for patterns in groups:
        one = F.col("t").rlike(any_regex(patterns))
        each = F.greatest(*[F.col("t").rlike(any_regex([p, "^$(never)"])) for p in patterns])
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(one, each).collect()
        assert all(a == b for a, b in rows) and any(a for a, _ in rows)
    assert any_regex(["no va", "mal"]).startswith("(?=[mn])")
