"""Held-out accuracy of the trained operators, and SimHash groups against plain Python, on texts made up here."""

import random
import re

import xxhash

from charla.llm import extraction, language, quality, simhash

WORDS = {
    "en": "the parcel was sent to your house and will be there with the driver this morning".split(),
    "es": "el paquete fue enviado a su casa y llegará con el repartidor durante esta mañana".split(),
}


def sentence(rng, lang="en", n=12):
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + "."


def test_quality_scores_tell_held_out_documents_apart(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        text = " ".join(sentence(rng, n=rng.randrange(6, 14)) for _ in range(rng.randrange(3, 9)))
        if not good:  # letters and marks in disorder
            text = "".join(rng.sample(text, len(text))).upper() + "$$ >> " * rng.randrange(1, 9)
        rows.append((i, text, good, "own"))
        labels.append((i, good))
    odd = [(1000, None, -1, "own"), (1001, "", -1, "own"), (1002, "the parcel " * 100_000, -1, "own"), (None, "x", -1, "own"), (1003, "", -1, "own"), (1003, "", -1, "own")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, truth int, quality_score string")
    known = spark.createDataFrame(labels, "doc_id long, quality int").where("doc_id % 4 < 2")
    scored = quality.score_quality(docs, quality.train_quality_model(docs, known)).collect()
    held_out = [(r["quality_score"] >= 0.5) == r["truth"] for r in scored if r["truth"] >= 0 and r["doc_id"] % 4 >= 2]
    assert len(held_out) == 200 and sum(held_out) >= 190
    assert len(scored) == len(rows) + len(odd) and all(0 <= r["quality_score"] <= 1 for r in scored)


def test_languages_come_from_the_text_and_else_from_the_host(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, lang, sentence(rng, lang, 40)) for i, lang in enumerate(["en", "es"] * 60)], "doc_id long, lang string, text string")
    pages, want = [], {}
    for i in range(80):
        lang = ("en", "es")[i % 2]
        pages.append((i, f"https://www.{lang}-news.example/{i}", f"<html lang='{lang}'><p>{sentence(rng, lang, 30)}</p></html>", "own"))
        want[i] = lang
    for i, lang in ((100, "en"), (101, "es")):  # nothing to read: the other pages of the host decide
        pages.append((i, f"http://www.{lang}-news.example/empty", "<p>12345</p>", "own"))
        want[i] = lang
    odd = [(200, None, None, None), (201, "", "", None), (201, "", "", None), (202, "no address", "<p>" + "the parcel " * 50_000, None)]
    frame = spark.createDataFrame(pages + odd, "page_id long, url string, html string, language string")
    found = language.identify_languages(frame, language.train_text_model(docs, ["en", "es"])).collect()
    assert len(found) == len(pages) + len(odd) and all(0.5 <= r["probability"] <= 1 for r in found)
    assert {r["page_id"]: r["language"] for r in found if r["page_id"] < 200} == want
    assert [r["language"] for r in found if r["page_id"] == 202] == ["en"]


def test_main_texts_of_whole_pages(spark):
    rng = random.Random(7)

    def page(i):
        article = [sentence(rng, n=rng.randrange(8, 30)) for _ in range(rng.randrange(2, 7))]
        menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in rng.sample(["Home", "News", "Sport", "Contact", "About"], 3))
        body = "".join(f"<p>{t.replace('the', '<b>the</b>', 1).replace('and', '&#97;nd')}</p>\n" for t in article)
        html = f"<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul>{menu}</ul></nav><article>{body}<script>var a = '<p>no</p>';</script></article><footer><p>All rights reserved {i}</p></footer></body></html>"
        return i, html, " ".join(article), 1

    pages = [page(i) for i in range(160)]
    odd = [(900, None, "", 1), (901, "", "", 1), (901, "", "", 1), (902, "<nav><a>Home</a></nav>", "", 1)]
    frame = spark.createDataFrame(pages + odd, "page_id long, html string, want string, text int")
    labeller = extraction.train_labeller(frame.where("page_id < 100"))
    found = extraction.extract_main_text(frame, labeller)
    assert found.count() == len(pages) + len(odd)
    right = {r["page_id"]: r["text"] == r["want"] for r in found.collect()}
    assert sum(right[i] for i in range(100, 160)) >= 58
    assert right[900] and right[901]


def test_near_duplicate_groups_equal_a_plain_search(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(WORDS["es"], k=60)) for _ in range(12)]
    for _ in range(70):  # edits of edits give chains of links
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = rng.choice(["EL", "casa azul", "y\t\x0b", "Á"])
        texts.append(" ".join(words))
    texts += [None, "", " \n", "El", "el", "uno dos tres", texts[0], texts[0].upper()]

    def plain(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = [plain(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(texts))]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in rows} == dict(enumerate(zip(bits, root)))
    assert 1 < len(set(root)) < len(set(bits))
