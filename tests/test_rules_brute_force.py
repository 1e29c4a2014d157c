"""Text, breakdown and sentiment jobs against a plain-Python statement of the
same rules, on every conversation of the small tables."""

import os
import re
from difflib import SequenceMatcher
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from charla.functions import lexicon as lx
from charla.jobs import rules
from charla.operators import breakdowns as bd
from charla.operators import sentiment as st
from charla.operators import text as tx
from charla.operators.conversations import DAY_KEY


def decode(text):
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


def norm(text):
    return " ".join(text.lower().split())


def ratio(a, b):
    return SequenceMatcher(None, a, b).ratio() if a and b else 0.0


def py_regex(patterns):
    return re.compile("|".join(f"(?:{p.replace('{WORD}', r'(?<!\w)').replace('{END}', r'(?!\w)')})" for p in patterns))


FRUST = py_regex(lx.FRUSTRATION_PATTERNS)
CONF = py_regex(lx.CONFUSION_PATTERNS)
URG = py_regex(lx.URGENCY_PATTERNS)
SAT = py_regex(lx.SATISFACTION_PATTERNS)
TRACK = py_regex(lx.TRACKING_PATTERNS)
ERR = py_regex(lx.BOT_ERROR_PATTERNS)
ABANDON = py_regex(lx.SHORT_ABANDON_PATTERNS)
INFO = py_regex(lx.SHORT_INFO_PATTERNS)


def rules_for(conv, tipo):
    conv = [(r, decode(c), t) for r, c, t in conv]
    user = [norm(c) for r, c, _ in conv if r == "user"]
    asst = [norm(c) for r, c, _ in conv if r == "assistant"]
    u, a = " ".join(user), " ".join(asst)
    n = len(conv)
    blob = " ".join(c for _, c, _ in conv).lower()
    keywords = [k for k in lx.KEYWORDS if (k in blob if k == "cas-" else re.search(r"(?<!\w)" + k, blob))]
    loop_user = any(len(user[i]) >= 8 and ratio(user[i], user[j]) >= 0.82 for i in range(len(user)) for j in range(i + 1, len(user)))
    tracking = sum(1 for m in user if TRACK.search(m)) >= 2
    flags = [
        loop_user,
        tracking,
        sum(1 for m in asst if any(p in m for p in lx.BOT_ASKS_TRACKING_LOOP)) >= 2,
        bool(FRUST.search(u)),
        any(p in a for p in lx.SELLER_PHRASES)
        and any(re.search(r"(?<!\w)si(?!\w)", m) for m in user)
        and any(p in m for m in user for p in lx.SELLER_COMPLAINT_PHRASES),
        n >= 14,
        len(user) >= 6 and len(set(user)) <= 3,
        any(len(asst[i]) > 40 and ratio(asst[i], asst[i + 1]) >= 0.75 for i in range(len(asst) - 1)),
    ]
    tags = [t for t, f in zip(lx.BREAKDOWN_TAGS, flags) if f]
    short = (tipo or "").strip().lower() == "abandono" or n <= 2 or len(user) <= 1
    if short:
        if (not u.strip() and not a.strip()) or ERR.search(a):
            label = ("Error", 0.18)
        elif FRUST.search(u):
            label = ("Frustración", 0.35)
        elif CONF.search(u):
            label = ("Confusión", 0.28)
        elif URG.search(u) or "reclamo" in u:
            label = ("Urgencia", 0.30)
        elif SAT.search(u):
            label = ("Satisfacción", 0.30)
        elif "estado de mi env" in u or any(p in a for p in lx.BOT_ASKS_TRACKING):
            label = ("Resolución", 0.25)
        elif ABANDON.search(u):
            label = ("Abandono", 0.24)
        elif INFO.search(u):
            label = ("Resolución", 0.22)
        else:
            label = ("Abandono", 0.22)
    else:
        both = u + " " + a
        s = {"Frustración": 0, "Confusión": 0, "Urgencia": 0, "Satisfacción": 0, "Resolución": 20}
        if FRUST.search(u):
            s["Frustración"] += 80
        if loop_user or tracking:
            s["Frustración"] += 20
            s["Urgencia"] += 15
        if CONF.search(u):
            s["Confusión"] += 40
        if u.count("?") >= 3:
            s["Confusión"] += 25
        if URG.search(both):
            s["Urgencia"] += 35
        if "reclamo" in both and "estado de mi env" in u:
            s["Urgencia"] += 20
        if SAT.search(u):
            s["Satisfacción"] += 35
        if "caso creado" in a or "cas-" in a:
            s["Satisfacción"] += 35
        if "cas-" in both and n >= 10:
            s["Satisfacción"] += 15
        if n <= 8 and "estado de mi env" in u and s["Frustración"] < 30:
            s["Resolución"] += 35
        top = max(s.values())
        name = next(k for k in lx.SCORED_LABELS if s[k] == top)
        label = (name, min(max(top, 8), 95) / 100.0)
    technical = (not u.strip() and not a.strip()) or bool(ERR.search(a))
    return {
        "user_text": u,
        "asst_text": a,
        "keywords": keywords,
        "tags": tags,
        "label": label,
        "short": short,
        "technical_error": technical,
    }


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
def test_rules_match_python(spark, folder):
    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    days = rules._days(spark, folder).select(*DAY_KEY, "history", "tipo_sesion")
    coerced = tx.coerce_history(days).join(days.select(*DAY_KEY, "tipo_sesion"), list(DAY_KEY))
    decoded = coerced.select(*DAY_KEY, "tipo_sesion", tx.decode_conversation(F.col("conversation")).alias("conversation"))
    inputs = bd.rule_inputs(decoded)
    flags = [fn() for fn in bd.DETECTORS.values()]
    tags = F.array_compact(F.array(*[F.when(f, F.lit(t)) for f, t in zip(flags, lx.BREAKDOWN_TAGS)]))
    out = inputs.select(
        *DAY_KEY,
        "tipo_sesion",
        "user_text",
        "asst_text",
        tx.keywords_column().alias("keywords"),
        tags.alias("tags"),
        st.label_column(st.short_column()).alias("label"),
        st.short_column().alias("short"),
        st.technical_error_column().alias("technical_error"),
    )
    raw = {(r["session_id"], r["message_date"]): r for r in coerced.collect()}
    mismatches = []
    for row in out.collect():
        key = (row["session_id"], row["message_date"])
        conv = [(m["role"], m["content"], m["timestamp"]) for m in raw[key]["conversation"]]
        want = rules_for(conv, row["tipo_sesion"])
        got = {
            "user_text": row["user_text"],
            "asst_text": row["asst_text"],
            "keywords": list(row["keywords"]),
            "tags": list(row["tags"]),
            "label": (row["label"]["sentiment"], row["label"]["confidence"]),
            "short": row["short"],
            "technical_error": row["technical_error"],
        }
        for field in want:
            if want[field] != got[field]:
                mismatches.append((key, field, want[field], got[field]))
    assert not mismatches, mismatches[:5]


def summary_for(conv):
    last = [c for r, c, _ in conv if r == "assistant"]
    text = last[-1].strip() if last else ""
    if not text:
        text = conv[0][1] if conv else ""
    text = text.replace("\n", " ").strip()
    return text[:57] + "..." if len(text) > 60 else text


def clock_for(conv, start):
    import datetime as dt

    for _, _, ts in conv:
        try:
            dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
        except ValueError:
            continue
        if re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}", ts):
            return ts[11:16]
    return start.strftime("%H:%M") if start else ""


def pairs_for(conv):
    texts = [norm(c) for _, c, _ in conv]
    found = []
    for i, (role, _, _) in enumerate(conv):
        if role not in ("user", "assistant") or not texts[i]:
            continue
        for j in range(i + 1, len(conv)):
            if conv[j][0] == role and ratio(texts[i], texts[j]) >= 0.82:
                found.append((i, j))
                break
    return found


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
def test_summary_start_and_pairs_match_python(spark, folder):
    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    decoded = rules.decoded_conversations(spark, folder, with_types=True)
    out = decoded.select(
        *DAY_KEY,
        "conversation",
        "fecha_inicio",
        tx.summary_column().alias("summary"),
        *tx.start_columns(F.col("conversation"), F.col("fecha_inicio")),
    ).collect()
    pairs = {}
    for r in tx.similar_messages(decoded.select(*DAY_KEY, "conversation")).collect():
        pairs.setdefault((r["session_id"], r["message_date"]), []).append((r["position"], r["similar_position"]))
    bad = []
    for row in out:
        key = (row["session_id"], row["message_date"])
        conv = [(m["role"], m["content"], m["timestamp"]) for m in row["conversation"]]
        if row["summary"] != summary_for(conv):
            bad.append((key, "summary", row["summary"], summary_for(conv)))
        if row["time"] != clock_for(conv, row["fecha_inicio"]):
            bad.append((key, "time", row["time"]))
        if row["date"] != row["fecha_inicio"].strftime("%Y-%m-%d"):
            bad.append((key, "date", row["date"]))
        if sorted(pairs.get(key, [])) != pairs_for(conv):
            bad.append((key, "pairs", sorted(pairs.get(key, [])), pairs_for(conv)))
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
def test_breakdown_sentiment_matrix_matches_python(spark, folder):
    from collections import Counter

    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    over = {r["session_id"]: r["sentiment"] for r in spark.read.parquet(os.path.join(folder, "sentiment_overrides.parquet")).collect()}
    typed = rules.typed_conversations(spark, folder).select(*DAY_KEY, "tipo_sesion", "conversation").collect()
    want = Counter()
    for row in typed:
        conv = [(m["role"], m["content"], m["timestamp"]) for m in row["conversation"]]
        found = rules_for(conv, row["tipo_sesion"])
        label = over[row["session_id"]] if row["session_id"] in over else found["label"][0]
        for tag in found["tags"] or ["ninguno"]:
            want[(tag, label)] += 1
    got = {(r["tag"], r["sentiment"]): r["conversaciones"] for r in rules.breakdown_sentiment_matrix(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
def test_daily_rule_reports_match_python(spark, folder):
    from collections import Counter, defaultdict

    if not os.path.isdir(folder):
        pytest.skip("missing tables")
    over = {
        r["session_id"]: (r["sentiment"], 0.5 if r["confidence"] is None else r["confidence"])
        for r in spark.read.parquet(os.path.join(folder, "sentiment_overrides.parquet")).collect()
    }
    typed = rules.typed_conversations(spark, folder).select(*DAY_KEY, "tipo_sesion", "conversation").collect()
    tags, words = Counter(), Counter()
    mix = defaultdict(list)
    for row in typed:
        conv = [(m["role"], m["content"], m["timestamp"]) for m in row["conversation"]]
        found = rules_for(conv, row["tipo_sesion"])
        day = row["message_date"]
        for t in found["tags"]:
            tags[(day, t)] += 1
        for k in found["keywords"]:
            words[(day, k)] += 1
        label = over.get(row["session_id"], found["label"])
        mix[(day, label[0])].append(label[1])
    got_tags = {(r["message_date"], r["tag"]): r["conversaciones"] for r in rules.breakdown_daily_counts(spark, folder).collect()}
    got_words = {(r["message_date"], r["keyword"]): r["conversaciones"] for r in rules.keyword_daily_counts(spark, folder).collect()}
    assert got_tags == dict(tags)
    assert got_words == dict(words)
    got_mix = {(r["message_date"], r["sentiment"]): (r["conversaciones"], r["confianza_media"]) for r in rules.sentiment_daily_mix(spark, folder).collect()}
    assert set(got_mix) == set(mix)
    for key, values in mix.items():
        assert got_mix[key][0] == len(values)
        assert got_mix[key][1] == pytest.approx(sum(values) / len(values))
