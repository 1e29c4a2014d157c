"""The live list of waiting customers and the dry run of a refresh, on rows made up here."""

import datetime as dt
import random

from charla.plans.dry_run import compare_rows, refresh_dry_run, standard_builders
from charla.sources import tables
from charla.streaming.waiting import start_waiting_customers, waiting_customers
from tests.helpers import raw_session

RAW = "session_id string, documento_json_crudo string"


def test_an_answer_takes_messages_off_the_list_whenever_it_arrives(spark, scratch_dir):
    rng = random.Random(8)
    source, target, checkpoint = (f"{scratch_dir}/{n}" for n in ("source", "open", "checkpoint"))
    said, seen_waiting = {}, set()
    for _ in range(4):  # each step lands one file and restarts the stream
        documents = []
        for _ in range(25):
            session = f"s{rng.randrange(15)}"
            messages = [(rng.choice(["user", "user", "assistant", "User", None]), rng.choice(["a", "b", None]), f"2026-12-01T10:00:{rng.randrange(12):02d}Z") for _ in range(rng.randrange(3))]
            documents += [raw_session(session, messages, expires=None)] * 2
            said.setdefault(session, set()).update(messages)
        spark.createDataFrame(documents, RAW).coalesce(1).write.mode("append").parquet(source)
        start_waiting_customers(spark, source, target, checkpoint, buckets=4).awaitTermination()
        want = {}
        for session, messages in said.items():
            answered = max((t for r, _, t in messages if r == "assistant"), default="")
            asked = [t for r, _, t in messages if r == "user" and t > answered]
            if asked:
                want[session] = (min(asked)[:-1], max(asked)[:-1], len(asked))
        got = {r[0]: (r[1].isoformat(), r[2].isoformat(), r[3]) for r in waiting_customers(spark, target).collect()}
        assert got == want
        seen_waiting |= set(got)
    assert seen_waiting - set(got)  # some were answered meanwhile


def test_rows_are_compared_by_key(spark):
    schema = "k int, day date, v array<string>, fecha_carga timestamp"
    day, old, new = dt.date(2026, 12, 1), dt.datetime(2026, 12, 1), dt.datetime(2026, 12, 2)
    stored = spark.createDataFrame([(1, day, ["a"], old), (2, day, None, old), (3, day, ["c"], old), (None, day, ["n"], old), (5, day, [], old)], schema)
    built = spark.createDataFrame([(1, day, ["a"], new), (2, day, None, new), (3, day, None, new), (None, day, ["n"], new), (6, day, [], new)], schema)
    assert tuple(compare_rows(built, stored, ["k", "day"]).first()) == (2, 1, 2, 2)
    assert tuple(compare_rows(built.limit(0), stored.limit(0), ["k"]).first()) == (0, 0, 0, 0)


def test_a_dry_run_takes_any_named_builder_and_writes_nothing(spark, scratch_dir):
    stored, built = (spark.createDataFrame(rows, "k int, v string") for rows in ([(1, "a"), (2, "b")], [(2, "x"), (3, "c")]))
    path = f"{scratch_dir}/t"
    tables.overwrite_table(tables.load_stamp(stored), path)
    columns = "catalog string, schema string, nombre string, origen string, modo string, python_function string, query_sql_path string, primary_key array<string>, where int"
    specs = spark.createDataFrame([
        ("c", "s", "merged", "python", "MERGE", "mine", None, ["k"], None), ("c", "s", "replaced", "python", "overwrite", "mine", None, ["k"], None),
        ("c", "s", "added", "sql", "append", None, "mine.sql", ["k"], None), ("c", "s", "keyless", "sql", "overwrite", None, "mine.sql", None, None),
        ("c", "s", "unknown", "python", "append", "other", None, None, None), ("c", "s", "faulty", "python", "replace", "mine", None, ["k"], None),
    ], columns)
    names = ["merged", "replaced", "added", "keyless"]
    got = {r[0]: tuple(r)[1:] for r in refresh_dry_run(specs, {"mine": lambda s: built, "mine.sql": lambda s: built}, dict.fromkeys(names, path)).collect()}
    none = (None,) * 4
    assert got == {
        "merged": (None, 1, 1, 0, 0), "replaced": (None, 1, 1, 0, 1), "added": (None, 2, 0, 0, 0), "keyless": (None, 2, 0, 0, 2),
        "unknown": ("constructor", *none), "faulty": ("modo", *none),
    }
    assert sorted((r["k"], r["v"]) for r in tables.read_table(spark, path).collect()) == [(1, "a"), (2, "b")]


def test_builders_share_the_stored_messages(spark, scratch_dir):
    raw = spark.createDataFrame([raw_session("a", [("user", "hola", "2026-12-30T10:00:00Z")])], "session_id string, documento_json_crudo string")  # made up
    texts = "EvalResolvReq string, AtencionIA string, OperadorAbre string, OperadorCierra string"
    answers = spark.createDataFrame([], f"IdRespuesta string, IdUsuario string, Fecha timestamp, EvalIA double, EvalAcceso double, {texts}")
    stored, direct = (standard_builders(raw, answers, None, "2026-12-31", tables=t) for t in (tables.TemporaryTables(spark, f"{scratch_dir}/messages"), None))
    for name, build in stored.items():
        rows = build({"where": None})
        assert "from_json" not in rows._jdf.queryExecution().executedPlan().toString()
        kept = [c for c in rows.columns if c != "fecha_carga"]
        assert rows.select(kept).collect() == direct[name]({"where": None}).select(kept).collect()
