"""Source divergence, conversation prefixes and personal data against plain Python, on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from charla.llm import divergence, prefixes, privacy

WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


@pytest.mark.parametrize("cells", [2_000_000, 30])
def test_source_divergences(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "SHARD_CELLS", cells)
    rng = random.Random(2)
    words = ["Año", "the", "THE", "x1y", "Ñandú", "ñandú", "a-b", "", "only"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["es", "en", None]), rng.choice(["s1", "s2", "é", "Z"]), 1) for _ in range(120)]
    rows += [(None, "es", "silent", 1), ("rare", "xx", "alone", 1), ("", "xx", "other", 1), ("the " * 50_000, "en", "s1", 1), rows[0]]
    got = sorted(map(tuple, divergence.source_divergences(spark.createDataFrame(rows, "text string, lang string, source string, rank int")).collect()))
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, _ in rows:
        lang, found = lang or "", Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or ""))
        docs[lang].update(found.keys())
        counts[lang, source] += found
        groups[lang].add(source)
    want = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]
        share = {}
        for s in (*sources, ""):
            own = {t: sum(counts[lang, o][t] for o in (sources if s == "" else [s])) for t in kept}
            share[s] = {t: 1 + 10**9 * (n + 2) // (sum(own.values()) + 2 * len(kept)) for t, n in own.items()}
        for s in sources:
            pairs = [(-sum((share[s][t] - share[o][t]) ** 2 // (share[s][t] + share[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((share[s][t] - share[""][t]) ** 2 // (share[s][t] + share[""][t])), t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > share[""][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                want += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    assert got == sorted(want)


@pytest.mark.parametrize("turns", [200_000, 25])
def test_prefix_trie(spark, monkeypatch, turns):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", turns)
    monkeypatch.setattr(prefixes, "ID_RANGE", 4)
    rng = random.Random(3)
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", "é"])) for _ in range(rng.randrange(5))] for c in range(60)}
    talks |= {c: [("user", "hello"), ("bot", "same")] for c in range(60, 90)} | {90: [("", "")] * 300, 91: []}
    rows = [(c, k if k else None, r or None, x or None, "n") for c, talk in talks.items() for k, (r, x) in enumerate(talk)] + [(None, 1, "user", "a", "n")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string")
    got = prefixes.prefix_trie(frame, spark.createDataFrame([(c,) for c in [*talks, 91, None]], "conv_id long")).collect()
    members, below = defaultdict(list), defaultdict(set)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
            below[tuple(talk[: d - 1])].update({tuple(talk[:d])} if d else ())
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not below[node]
            saved[node[:d]] += (len(inside) - 1) * (len(node[-1][1]) if node else 0)
    want = [
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    ]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    assert divergence.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
    assert prefixes.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), spark.createDataFrame([], "conv_id long")).count() == 0
    assert privacy.find_private_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_spans(text):
    """The four patterns as they read, checked one match after the other."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_patterns_equal_a_plain_search():
    # invented values
    cases = ["a@b.c", "a@b@c.d", "@b.c.d@e.f", "x.@-.-", "1.2.3.4.5.6.7.8", "001.02.3.256", "4111 1111-1111 1111", "+1 (499) 555-6503.", "+12", "é1@x.yé", ""]
    rng = random.Random(4)
    cases += ["".join(rng.choices("ab.@1+ -(4é", k=rng.randrange(60))) for _ in range(20_000)]
    cases += ["".join(rng.choices("0123 -", k=24)) for _ in range(3_000)]
    for text in cases:
        assert privacy.private_spans(text) == plain_spans(text), text
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000):
        privacy.private_spans(run)  # ends soon


def test_words_that_disclose_a_value_are_found_everywhere(spark):
    # an invented nickname that nearly always stands beside one invented address
    rows = [(i, f"note{i} from Zork at {i} ann@example.com says hello", "x") for i in range(6)]
    rows += [(i, f"hello says the paper {i}", "x") for i in range(6, 30)] + [(30, "about zork é Zork", "x"), (31, None, "x"), (31, "", "x"), (None, "write to bob@example.com", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in privacy.find_private_data(docs).collect() if r["doc_id"] != 31}
    assert found[30] == [("term", 6, 10), ("term", 13, 17)] and found[7] == [] and found[None] == [("email", 9, 24)]
    text, spans = rows[2][1], found[2]
    assert [k for k, *_ in spans][0] == "email" and "Zork" in [text[a:b] for k, a, b in spans if k == "term"]
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(docs, remove=0.95).collect()}
    assert clean[30] == "about [word] é [name]" and "[email]" in clean[2] and clean[7] == rows[7][1]
    gone = {r["doc_id"]: r["text"] for r in privacy.sanitise(docs, remove=0.8).collect()}
    assert gone[30] == "about  é "
    assert len(privacy.find_private_data(docs).collect()) == len(rows)
