"""Streaming jobs: restarts resume from the checkpoint without loss or doubles."""

import os

from pyspark.sql import functions as F

from charla.jobs.common import sessions, surveys
from charla.operators.messages import unpack_messages
from charla.operators.surveys import isn_breakdown
from charla.plans.dashboard import dashboard_base
from charla.schemas import DASHBOARD_BASE, ISN_DAY, MESSAGES
from charla.sources.tables import read_table
from charla.streaming.jobs import session_messages, start_base_refresh, start_session_ingest, start_survey_isn


def _split(df, folder, parts):
    """Write a table as `parts` files in two waves: first half, second half."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    waves = []
    for wave in range(2):
        path = os.path.join(folder, f"wave{wave}")
        half = tagged.where((F.col("_part") % 2) == wave).drop("_part")
        half.repartition(parts // 2).write.parquet(path)
        waves.append(path)
    return waves


def _land(spark, wave_path, source):
    """Move a wave's files into the streamed folder (copy through Spark)."""
    spark.read.parquet(wave_path).write.mode("append").parquet(source)


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_base_stream_refresh_equals_backfill(spark, sf001, scratch_dir):
    raw = sessions(spark, sf001)
    answers = surveys(spark, sf001)
    waves = _split(raw, scratch_dir, 4)
    source = os.path.join(scratch_dir, "source")
    target = os.path.join(scratch_dir, "base")
    checkpoint = os.path.join(scratch_dir, "ck")
    for wave in waves:
        _land(spark, wave, source)
        q = start_base_refresh(spark, source, answers, target, checkpoint, "2026-12-31", buckets=8, max_files_per_trigger=1)
        q.awaitTermination()
    cols = [c for c in DASHBOARD_BASE.names if c != "fecha_carga"]
    got = read_table(spark, target, DASHBOARD_BASE)
    want = dashboard_base(raw, answers, "2026-12-31", None)
    assert _bag(got, cols) == _bag(want, cols)


def test_session_ingest_restart(spark, sf001, scratch_dir):
    raw = sessions(spark, sf001)
    waves = _split(raw, scratch_dir, 4)
    source = os.path.join(scratch_dir, "source")
    target = os.path.join(scratch_dir, "messages")
    checkpoint = os.path.join(scratch_dir, "ck")
    for wave in waves:
        _land(spark, wave, source)
        start_session_ingest(spark, source, target, checkpoint).awaitTermination()
    cols = unpack_messages(raw).columns
    assert _bag(spark.read.parquet(target), cols) == _bag(unpack_messages(raw), cols)

    # A refresh from the stored messages equals one from the raw documents.
    from charla.plans import refresh as rf

    answers = surveys(spark, sf001)
    from_store, from_raw = os.path.join(scratch_dir, "b1"), os.path.join(scratch_dir, "b2")
    rf.refresh_dashboard_base_from_messages(spark, target, answers, from_store, "2026-12-31", 10)
    rf.refresh_dashboard_base(raw, answers, from_raw, "2026-12-31", 10)
    names = [c for c in DASHBOARD_BASE.names if c != "fecha_carga"]
    assert _bag(read_table(spark, from_store, DASHBOARD_BASE), names) == _bag(read_table(spark, from_raw, DASHBOARD_BASE), names)


def test_survey_isn_stream_restart(spark, sf001, scratch_dir):
    answers = surveys(spark, sf001)
    waves = _split(answers, scratch_dir, 4)
    source = os.path.join(scratch_dir, "source")
    target = os.path.join(scratch_dir, "isn")
    checkpoint = os.path.join(scratch_dir, "ck")
    for wave in waves:
        _land(spark, wave, source)
        start_survey_isn(spark, source, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = read_table(spark, target, ISN_DAY)
    want = isn_breakdown(answers, "2026-10-01", "2026-12-31")
    assert _bag(got, ISN_DAY.names) == _bag(want, ISN_DAY.names)


def test_messages_of_a_busy_session_are_not_sorted_in_one_task(spark):
    stored = spark.createDataFrame([("a", 0), ("b", 0), ("a", 1), (None, 0)], "session_id string, batch int")
    stored = stored.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGES.fields if f.name != "session_id"])
    touched = stored.where("batch = 1").select("session_id").distinct()
    rows = session_messages(stored, touched, 1)
    assert [r["session_id"] for r in rows.collect()] == ["a", "a"]
    grouped = rows.groupBy("session_id", "role").count()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in grouped and "hashpartitioning(session_id" in grouped and "role" in grouped.split("hashpartitioning(")[1].split(")")[0]
