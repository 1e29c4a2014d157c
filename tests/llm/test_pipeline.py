"""The whole corpus pipeline on small tables made up here."""

import os
import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids string, sequence_id string"


def write(spark, folder, docs, labels, items):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_empty_tables_give_no_sequences(spark, scratch_dir):
    assert corpus_pipeline.run(spark, write(spark, scratch_dir, [], [], [])).count() == 0


def test_clean_documents_stay_and_the_others_go(spark, scratch_dir):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("par", "ca", "mo", "ti", "sel", "dru") for b in ("lo", "ne", "rit", "vas", "ku", "mer")]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(60, 140))) for i in range(200)}
    bad = set(range(0, 200, 4))
    for i in bad:
        texts[i] = "".join(rng.sample(texts[i], len(texts[i]))).upper() + " $$ >>" * 20
    item = " ".join(rng.choices(words, k=30))
    leaks, copies, near = {301: f"{texts[1]} {item} {texts[2]}"}, {302: texts[5], 303: texts[5]}, {304: texts[6] + " parlo"}
    texts |= leaks | copies | near
    rows = [(i, t, "en", "s", len(t), "own", "own") for i, t in texts.items()]
    odd = [(400, None, None, None, None, None, None), (401, "", "", "", 0, "", "")]
    labels = [(i, int(i not in bad), 0) for i in range(200)]
    packed = corpus_pipeline.run(spark, write(spark, scratch_dir, rows + odd, labels, [(1, item), (2, None)])).collect()
    kept = {r["doc_id"] for r in packed}
    clean = set(range(200)) - bad - {5}
    assert len(kept & clean) >= 0.97 * len(clean)
    assert not kept & bad and not kept & leaks.keys() and not kept & near.keys()
    assert len(kept & {5, *copies}) == 1
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
