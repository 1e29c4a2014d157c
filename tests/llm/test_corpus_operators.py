"""The corpus operators against plain Python on small, made-up rows, odd ones included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from charla.llm import decontamination, exact, extraction, language, likelihood, packing, passages, quality, sharding, simhash
from charla.llm.joins import join_groups
from charla.llm.markup import leaf_blocks

DOCS = "doc_id long, text string, n long, row string"


def made_up(n=120):
    """Texts from few words: copies, shared passages, NULL, empty and long texts, a repeated row and a missing id."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 90))) for _ in range(n)]
    texts[5:15] = [texts[4]] * 10
    for i in range(20, 40):
        texts[i] = f"{texts[i]}\t{passage}\n {texts[i + 1]}"
    texts[50:54] = [None, "", " \n", "x " * 30_000]
    rows = [(i, t, 1, "r") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, texts[8], 1, "r")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_duplicates(docs):
    got = exact.mark_exact_duplicates(docs).collect()
    groups = Counter(t or "" for _, t, *_ in made_up())
    assert len(got) == len(made_up()) and sum(r["kept"] for r in got) == len(groups)
    for r in got:
        assert r["group_size"] == groups[r["text"] or ""]
        assert r["keep_id"] == max(i for i, t, *_ in made_up() if i is not None and (t or "") == (r["text"] or ""))
    assert exact.drop_exact_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("strings", [5_000, 3])
def test_repeated_passages(docs, monkeypatch, strings):
    monkeypatch.setattr(passages, "KEY_STRINGS", strings)
    rows = [(i, (t or "").encode().split()) for i, t, *_ in made_up()]
    first = {}
    for i, w in rows:
        for k in range(len(w) - 49) if i is not None else ():
            first[tuple(w[k : k + 50])] = min(i, first.get(tuple(w[k : k + 50]), i))
    want = Counter()
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for j in range(50)}
        want[i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    got = passages.remove_repeated_passages(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in got) == want


def test_copies_are_compared_as_one(spark, monkeypatch):
    sizes = {}

    class Counting(passages.Scratch):
        def save(self, df, name):
            saved = super().save(df, name)
            sizes[name] = saved.count()
            return saved

    monkeypatch.setattr(passages, "Scratch", Counting)
    text = " ".join(f"w{i}" for i in range(200))
    rows = passages.remove_repeated_passages(spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))).collect()
    assert Counter(r["n_removed"] for r in rows) == {200: 2999, 0: 1}
    assert sizes["strings-0"] * 3000 == sizes["packed-0"] < 3000 * 20 and sizes["crowded-0"] == 0


def test_near_pairs(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(60)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(1, 7))) for b in base for _ in range(4)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in base + near})
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), 4).collect()
    assert {(r["a"], r["b"]) for r in got} == want and len(got) == len(want)


def test_near_duplicates_keep_one(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert {groups[i] for i in range(4, 15)} == {4} and groups[51] == groups[52] == groups[50]
    kept = [r["doc_id"] for r in simhash.keep_one_of_near_duplicates(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(groups.values()) - {None})


def test_rows_without_a_key_are_joined_by_many_tasks(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 4, F.col("id")).alias("key"))
    groups = spark.createDataFrame([(k, 1) for k in range(4)], "key long, size long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = join_groups(rows, groups, ["key"], "size", 1000, "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(got) == 1000 and {r["key"] for r in got if r["size"]} == set(range(4))
    assert max(Counter(r["task"] for r in got).values()) < 300


def test_shards_are_even_and_keep_groups(docs):
    got = sharding.balanced_shards(docs, "text", 7).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == len(made_up()) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({r["slot"] for r in got if r["shard"] == s} == set(range(n)) for s, n in sizes.items())
    assert len({r["shard"] for r in got if r["text"] == made_up()[4][1]}) == 1


def test_shards_cut_only_what_no_shard_can_take(spark):
    links = ["large"] * 700 + [f"g{i}" for i in range(300) for _ in range(2 + i % 5)] + [None] * 100
    got = sharding.balanced_shards(spark.createDataFrame([(k,) for k in links], "link string"), "link", 10).collect()
    shards = {k: {r["shard"] for r in got if r["link"] == k} for k in set(links) - {None}}
    assert Counter(r["link"] for r in got) == Counter(links)
    assert set(Counter(r["shard"] for r in got).values()) == {200}
    assert len(shards.pop("large")) == 4 and all(len(s) == 1 for s in shards.values())


def test_packing_round_trip(docs, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    odd = [(900, "It's 12,5 % ÉTÉ été... <|endoftext|>, á 'S Don't!!", 1, "r")]
    docs = docs.filter("doc_id is not null and doc_id <> 7").union(docs.sparkSession.createDataFrame(odd, DOCS))
    packed = packing.pack_pieces(packing.token_pieces(docs, tokenizer)).collect()
    fill = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill[r["sequence_id"]]
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= 2048 and len(fill) <= -(-sum(fill.values()) // 2048) + 1
    for r in docs.collect():
        ids = b"".join(p["ids"] for p in sorted((p for p in packed if p["doc_id"] == r["doc_id"]), key=lambda p: p["piece"]))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(r["text"] or "", add_special_tokens=False).ids + [0]


def test_pipeline_returns_the_packed_tokens(docs, tokenizer):
    want = Counter((r["doc_id"], r["piece"], bytes(r["ids"])) for r in packing.token_pieces(docs, tokenizer).collect())
    got = corpus_pipeline.pack(docs.sparkSession, docs, "").collect()
    assert Counter((r["doc_id"], r["piece"], bytes(r["ids"])) for r in got) == want
    assert all(len(r["ids"]) == 4 * r["length"] for r in got)


def test_local_search_empties_bins():
    lengths = np.array([6, 4, 5, 3, 2])
    assert len(set(packing.empty_bins(lengths, np.array([0, 1, 1, 0, 2]), 10))) == 2


def test_local_search_pairs_all_items_of_a_bin():
    lengths = np.array([2] * 5 + [4] * 8 + [6, 6, 28, 15, 11, 28])
    bins = np.array([0] * 15 + [1, 2, 1, 1])
    assert len(set(packing.empty_bins(lengths, bins, 68))) == 2


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(3)
    item = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    edited = item[:50] + "zz" + item[52:100] + item[103:]
    half = item[: len(item) // 2]
    texts = [f"before {item} after", edited.upper(), item.replace(" ", " \n "), half, None, ""]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    )
    assert {r["doc_id"]: r["edits"] for r in found.collect()} == {0: 0, 1: 5, 2: 0}


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(0)
    norm = lambda x: x / x.sum(-1, keepdims=True)
    model = likelihood.HiddenMarkovModel(norm(rng.random(2)), norm(rng.random((2, 2))), norm(rng.random((2, 5))).T)
    seen = [3, 1, 4]
    total = 0.0
    for path in np.ndindex(2, 2, 2):
        p = model.start[path[0]] * model.emit[seen[0], path[0]]
        for t in (1, 2):
            p *= model.move[path[t - 1], path[t]] * model.emit[seen[t], path[t]]
        total += p
    got = likelihood.log_likelihoods(model, [np.array(seen, "<u2").tobytes(), np.array([2], "<u2").tobytes()])
    assert got[0] == pytest.approx(np.log10(total))


def test_pairwise_score_is_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    w, v, x = rng.normal(size=6), rng.normal(size=(6, 3)), rng.normal(size=6)
    model = quality.QualityModel(0.1, w, v, np.zeros(1), np.ones(1))
    y = 0.1 + w @ x + sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert model.score(np.zeros(6, int), np.arange(6), x, 1)[0] == pytest.approx(1 / (1 + np.exp(-y)))


def test_leaf_blocks_of_broken_markup():
    html = "<body><script>var a='</p>';</script><p>A &amp; <b>b</b>c<br>d<p>e<!-- x --><div class='ad'>f</div><a title='x>y'>g"
    assert [text for _, text in leaf_blocks(html)] == ["A & bc d", "e", "f", "g"]


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], DOCS + ", lang string, learn boolean, page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality_model(none, labels)
    results = [
        exact.mark_exact_duplicates(none), passages.remove_repeated_passages(none), simhash.near_duplicates(none),
        simhash.keep_one_of_near_duplicates(none), sharding.balanced_shards(none, "text", 3),
        packing.pack_pieces(packing.token_pieces(none, tokenizer)), quality.score_quality(none, model),
        decontamination.find_benchmark_passages(none, none.withColumn("item_id", F.col("doc_id"))),
        likelihood.score_texts(none, "learn"), extraction.extract_main_text(none, extraction.train_labeller(none)),
        language.identify_languages(none, language.train_text_model(none, ["en", "es"])),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_page_text_survives_custom_elements_and_formulas():
    page = "<article><p>One</p><select-box>x</select-box><p>Two</p><object-view>y</object-view><svg/><p>Three <math><mi>a</mi><mo>=</mo></math></p><select><option>no</select></article><p>Four</p>"
    assert [text for _, text in leaf_blocks(page)] == ["One", "x", "Two", "y", "Three a=", "Four"]
    deep = leaf_blocks("<div>a" * 3000)
    assert len(deep) == 3000 and len(deep[-1][0]) == 3000 and len(leaf_blocks("<div><p>a</div><p>b")[1][0]) == 1


def test_words_are_encoded_as_in_their_text(tokenizer):
    from tokenizers import Tokenizer

    words, whole = packing.WordTokens(tokenizer), Tokenizer.from_file(tokenizer)
    rng = random.Random(6)
    for text in ["\u0130.", "a\u0130,", *("".join(rng.choices("aB\u0130\u00e9\u00df.,!1", k=rng.randrange(1, 7))) for _ in range(5000))]:
        assert np.frombuffer(words[text.encode()], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_near_pairs_are_never_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("bits"))
    plan = simhash.near_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
