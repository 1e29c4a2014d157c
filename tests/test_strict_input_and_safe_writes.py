"""Odd documents, failed writes and values that exports must keep. All inputs are made up."""

import json

import pytest
from pyspark.sql import functions as F

from charla.operators.messages import session_fields, session_timestamps
from charla.operators.reports import claim_cases
from charla.operators.text import coerce_history
from charla.sources import readers, tables, writers

HISTORY = '[{"role":"user","content":"hola","timestamp":"2026-12-01T10:00:00Z"}]'


def fields(spark, text):
    return session_fields(spark.createDataFrame([("s", text)], "session_id string, documento_json_crudo string")).first()


OPEN = '{"dialog_state":"open"}'


@pytest.mark.parametrize("text", [OPEN + " trailing", "{'dialog_state':'open'}", OPEN[:-1], OPEN + "}", OPEN + ',"x":{}', OPEN + "," + OPEN, OPEN + "],[", f"[{OPEN}]", '{"dialog_state":"open","x":NaN}', "5", "null", ""])
def test_invalid_documents_have_no_fields(spark, text):
    assert fields(spark, text)["dialog_state"] is None


def test_a_message_of_any_length_is_read(spark):
    text = json.dumps({"dialog_state": "open", "all_history": [{"role": "user", "content": "x" * 21_000_000}]})
    row = fields(spark, text)
    assert row["dialog_state"] == "open" and len(row["all_history"][0]["content"]) == 21_000_000


@pytest.mark.parametrize("history", [HISTORY + " x", HISTORY + "," + HISTORY, HISTORY.replace('"', "'"), "{}", "5", "", "null", '[{"role":"user"},5]', '[{"role":"user"},null]', f"[{HISTORY}]"])
def test_history_texts_that_are_no_array_of_objects(spark, history):
    assert fields(spark, json.dumps({"all_history": history}))["all_history"] is None


INSTANT = "2026-12-01T10:00:00Z"


@pytest.mark.parametrize("value, known", [
    (INSTANT, True), ({"$date": INSTANT}, True), (INSTANT + "\n", False), (json.dumps({"$date": INSTANT}), False),
    ({"$date": {"$numberLong": "1"}}, False), ("1796119200000", False), (None, False),
])
def test_times_are_texts_or_wrapper_objects(spark, value, known):
    text = json.dumps({"expires_at": value, "updated_at": {"$date": INSTANT}})
    row = session_timestamps(spark.createDataFrame([("s", text)], "session_id string, documento_json_crudo string")).first()
    assert (row["expires_at"] is not None) == known and row["updated_at"] is not None


def test_history_text_may_start_with_a_line_break(spark):
    row = fields(spark, json.dumps({"dialog_state": "open", "all_history": "\n\t" + HISTORY}))
    assert [m["content"] for m in row["all_history"]] == ["hola"]


def test_repeated_keys_are_valid(spark):
    text = '{"dialog_state":"open","x":{"a":1,"a":2},"updated_at":{"$date":"2026-12-01T10:00:00Z","b":1,"b":2}}'
    raw = spark.createDataFrame([("s", text)], "session_id string, documento_json_crudo string")
    assert session_fields(raw).first()["dialog_state"] == "open"
    assert session_timestamps(raw).first()["updated_at"] is not None


def test_ingest_keeps_large_and_drops_invalid_lines(spark, scratch_dir):
    large = json.dumps({"session_id": "big", "text": "x" * 20_000_000})
    lines = [large, '{"session_id":"twice","a":1,"a":2}', '{"session_id":"junk"} junk', '{"session_id":5}', "{'session_id':'quotes'}"]
    with open(f"{scratch_dir}/lines.jsonl", "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    found = readers.document_ingest(spark, f"{scratch_dir}/lines.jsonl").select("session_id", F.length("documento_json_crudo").alias("n")).collect()
    assert {(r["session_id"], r["n"]) for r in found} == {("big", len(large)), ("twice", len(lines[1]))}


@pytest.mark.parametrize("text, contents", [("\n" + HISTORY, ["hola"]), ('[{"content":"a","x":1,"x":2}]', ["a"]), ('[{"content":"a"},5,null,"{",{"content":"b"}]', ["a", "b"]), ("{}", []), ("[", []), (None, []), (HISTORY + " x", []), (HISTORY + "," + HISTORY, []), (HISTORY.replace('"', "'"), []), ("null", [])])
def test_histories_given_as_text(spark, text, contents):
    days = spark.createDataFrame([("s", text)], "session_id string, history string").withColumn("message_date", F.lit("2026-12-01").cast("date"))
    assert [m["content"] for m in coerce_history(days).first()["conversation"]] == contents


def test_every_case_id_of_a_message_and_a_day_counts(spark):
    rows = [("s", "casos CAS-111 y CAS-222", "2026-12-01 10:00:00"), ("s", "CAS-333", "2026-12-01 11:00:00"), ("t", "CAS-111", "2026-12-03 11:00:00")]
    messages = spark.createDataFrame(rows, "session_id string, content string, at string").withColumn("message_timestamp", F.col("at").cast("timestamp"))
    found = {r["id_reclamo"]: (r["conversaciones"], r["sesiones"]) for r in claim_cases(messages).collect()}
    assert found == {"CAS-111": (2, 2), "CAS-222": (1, 1), "CAS-333": (1, 1)}


def test_a_failed_overwrite_keeps_the_old_rows(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    tables.overwrite_table(spark.range(5), path)
    bad = tables.enforce_not_null(spark.range(5).withColumn("id", F.when(F.col("id") < 3, F.col("id"))), ["id"])
    with pytest.raises(Exception, match="NULL in NOT NULL column"):
        tables.overwrite_table(bad, path)
    assert spark.read.parquet(path).count() == 5


def test_rows_with_a_null_key_are_all_inserted(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    tables.upsert_table(rows, path, ["k"])
    tables.upsert_table(rows, path, ["k"])
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [1, 1, 2, 2, 3]


def test_csv_keeps_texts_that_look_like_null(spark, scratch_dir):
    values = ["\\N", "\\\\N", None, "", "N", "a;b"]
    writers.write_csv(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"), f"{scratch_dir}/csv")
    assert {int(r["i"]): r["v"] for r in writers.read_csv(spark, f"{scratch_dir}/csv").collect()} == dict(enumerate(values))


def test_names_drop_what_is_not_ascii():
    assert [writers.clean_name(n) for n in ("Área m²", "Nº")] == ["Area_m", "N"]
