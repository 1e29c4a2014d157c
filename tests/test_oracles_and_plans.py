"""Jobs against DuckDB statements of their results, plus dataset invariants
and plan shape."""

import os
from decimal import Decimal

import duckdb
import pytest

from charla.jobs import conversations as conv
from charla.jobs import io
from charla.jobs import rules as rules_jobs
from charla.jobs import service as service_jobs
from charla.operators import breakdowns as breakdown_ops
from charla.operators import claims as claim_ops
from charla.operators import conversations as conv_ops
from charla.operators import episodes
from charla.operators import messages as message_ops
from charla.operators import quarantine
from charla.operators import reports as report_ops
from charla.operators import sentiment as sentiment_ops
from charla.operators import service as service_ops
from charla.operators import surveys as survey_ops
from charla.operators import text as text_ops
from charla.plans import dashboard as dashboard_plans
from charla.plans import refresh as refresh_plans
from charla.sources import readers
from charla.streaming import waiting

TABLES = ["chat_sessions", "survey_responses", "sentiment_overrides", "refresh_specs"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(value):
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12)
            else:
                assert a == b


CASES = [
    ("answer_dropoff", service_jobs.answer_dropoff, service_ops.ANSWER_DROPOFF_SQL),
    ("chat_episodes", service_jobs.chat_episodes, episodes.CHAT_EPISODES_SQL),
    ("waiting_customers_stream", service_jobs.waiting_customers_stream, waiting.WAITING_CUSTOMERS_SQL),
    ("survey_time_match", service_jobs.survey_time_match, survey_ops.SURVEY_TIME_MATCH_SQL),
    ("eligible_surveys", conv.eligible_surveys, survey_ops.ELIGIBLE_SURVEYS_SQL),
    ("isn_daily", conv.isn_daily, survey_ops.ISN_DAILY_SQL),
    ("isn_breakdown", io.isn_breakdown, survey_ops.ISN_BREAKDOWN_SQL),
    ("isn_total", io.isn_total, survey_ops.ISN_TOTAL_SQL),
    ("refresh_spec_check", io.refresh_spec_check, refresh_plans.REFRESH_SPEC_CHECK_SQL),
    ("table_scan", io.table_scan, readers.RAW_SESSIONS_SQL),
    ("csv_export", io.csv_export, readers.RAW_SESSIONS_SQL),
    ("parquet_scan", io.parquet_scan, readers.SURVEY_ANSWERS_SQL),
    ("query_preview", io.query_preview, readers.SURVEY_PREVIEW_SQL),
    ("sql_source", io.sql_source, readers.SURVEY_ANSWERS_SINCE_SQL),
    ("load_stamp", io.load_stamp, readers.SURVEY_LOAD_STAMP_SQL),
    ("session_fields", conv.session_fields, message_ops.SESSION_FIELDS_SQL),
    ("session_timestamps", conv.session_timestamps, message_ops.SESSION_TIMESTAMPS_SQL),
    ("unpack_messages", conv.unpack_messages, message_ops.UNPACKED_MESSAGES_SQL),
    ("lookback_filter", conv.lookback_filter, message_ops.LOOKBACK_MESSAGES_SQL),
    ("dedupe_messages", conv.dedupe_messages, message_ops.DEDUPED_MESSAGES_SQL),
    ("session_day_history", conv.session_day_history, conv_ops.SESSION_DAY_HISTORY_SQL),
    ("conversation_bounds", conv.conversation_bounds, conv_ops.CONVERSATION_BOUNDS_SQL),
    ("conversation_counts", conv.conversation_counts, conv_ops.CONVERSATION_COUNTS_SQL),
    ("session_type", conv.session_type, conv_ops.SESSION_TYPE_SQL),
    ("conversation_duration", conv.conversation_duration, conv_ops.CONVERSATION_DURATION_SQL),
    ("conversation_rank", conv.conversation_rank, conv_ops.CONVERSATION_RANK_SQL),
    ("claim_signals", conv.claim_signals, claim_ops.CLAIM_SIGNALS_SQL),
    ("case_id", conv.case_id, claim_ops.CASE_ID_SQL),
    ("claim_status", conv.claim_status, claim_ops.CLAIM_STATUS_SQL),
    ("join_claims", conv.join_claims, claim_ops.JOIN_CLAIMS_SQL),
    ("survey_rank", conv.survey_rank, survey_ops.SURVEY_RANK_SQL),
    ("join_survey_fifo", conv.join_survey_fifo, survey_ops.JOIN_SURVEY_FIFO_SQL),
    ("join_daily_isn", conv.join_daily_isn, survey_ops.JOIN_DAILY_ISN_SQL),
    ("sentiment_input", rules_jobs.sentiment_input, dashboard_plans.SENTIMENT_INPUT_SQL),
    ("report_period", rules_jobs.report_period, dashboard_plans.REPORT_PERIOD_SQL),
    ("sentiment_override", rules_jobs.sentiment_override, sentiment_ops.SENTIMENT_OVERRIDE_SQL),
    ("coerce_history", rules_jobs.coerce_history, text_ops.COERCED_HISTORY_SQL),
    ("long_conversation", rules_jobs.long_conversation, breakdown_ops.LONG_CONVERSATION_SQL),
    ("decode_messages", rules_jobs.decode_messages, text_ops.DECODED_MESSAGES_SQL),
    ("role_transcripts", rules_jobs.role_transcripts, text_ops.ROLE_TRANSCRIPTS_SQL),
    ("keywords", rules_jobs.keywords, text_ops.KEYWORDS_SQL),
    ("keyword_daily_counts", rules_jobs.keyword_daily_counts, text_ops.KEYWORD_DAILY_COUNTS_SQL),
    ("tracking_loop", rules_jobs.tracking_loop, breakdown_ops.TRACKING_LOOP_SQL),
    ("bot_asks_tracking_loop", rules_jobs.bot_asks_tracking_loop, breakdown_ops.BOT_ASKS_TRACKING_LOOP_SQL),
    ("frustration_signal", rules_jobs.frustration_signal, breakdown_ops.FRUSTRATION_SIGNAL_SQL),
    ("seller_deflection", rules_jobs.seller_deflection, breakdown_ops.SELLER_DEFLECTION_SQL),
    ("low_variety_loop", rules_jobs.low_variety_loop, breakdown_ops.LOW_VARIETY_LOOP_SQL),
    ("technical_error", rules_jobs.technical_error, sentiment_ops.TECHNICAL_ERROR_SQL),
    ("short_conversation", rules_jobs.short_conversation, sentiment_ops.SHORT_CONVERSATION_SQL),
    ("sentiment_short", rules_jobs.sentiment_short, sentiment_ops.SENTIMENT_SHORT_SQL),
    ("conversation_summary", rules_jobs.conversation_summary, text_ops.CONVERSATION_SUMMARY_SQL),
    ("conversation_start", rules_jobs.conversation_start, text_ops.CONVERSATION_START_SQL),
    ("document_quarantine", service_jobs.document_quarantine, quarantine.REJECTED_DOCUMENTS_SQL),
    ("recontact_daily", service_jobs.recontact_daily, service_ops.RECONTACT_DAILY_SQL),
    ("claim_case_latency", service_jobs.claim_case_latency, service_ops.CLAIM_CASE_LATENCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, sf01, name, job, sql):
    got = job(spark, sf01).collect()
    want = _duck(sf01).execute(sql).fetchall()
    assert _bag(got) == _bag(want)


REPORTS = [
    ("daily_engagement", "daily_engagement", report_ops.DAILY_ENGAGEMENT_SQL),
    ("claim_funnel_daily", "claim_funnel_daily", report_ops.CLAIM_FUNNEL_DAILY_SQL),
    ("survey_match_coverage", "survey_match_coverage", report_ops.SURVEY_MATCH_COVERAGE_SQL),
    ("hourly_load", "hourly_load", report_ops.HOURLY_LOAD_SQL),
    ("claim_cases", "claim_cases", report_ops.CLAIM_CASES_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORTS, ids=[c[0] for c in REPORTS])
def test_report_matches_duckdb(spark, sf01, name, job, sql):
    from charla.jobs import rules

    got = getattr(rules, job)(spark, sf01).collect()
    want = _duck(sf01).execute(sql).fetchall()
    _close(_bag(got), _bag(want))


def test_answer_times_match_duckdb(spark, sf01):
    got = service_jobs.bot_response_time_daily(spark, sf01).collect()
    _close(_bag(got), _bag(_duck(sf01).execute(service_ops.BOT_RESPONSE_TIME_DAILY_SQL).fetchall()))


ODD_CASES = CASES + [(name, getattr(rules_jobs, job), sql) for name, job, sql in REPORTS]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_duckdb_on_odd_rows(spark, name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    got = job(spark, odd).collect()
    want = _duck(odd).execute(sql).fetchall()
    assert _bag(got) == _bag(want)


@pytest.fixture(scope="module")
def base_all(spark, sf01):
    return conv.dashboard_base(spark, sf01, days=None, load_time="2027-01-01 06:00:00").cache()


def test_dashboard_base_invariants(base_all, spark, sf01):
    from pyspark.sql import functions as F

    rows = base_all.count()
    assert rows == base_all.select("session_id", "message_date").distinct().count()
    assert base_all.where(F.col("isn").isNotNull() & ~F.col("isn").between(-100, 100)).count() == 0
    assert base_all.where(F.size("history") == 0).count() == 0
    assert base_all.select("fecha_carga").distinct().count() == 1
    # every conversation day also appears in the day-level job of the same lookback
    days = conv.session_day_history(spark, sf01).count()
    assert days == rows


def test_matched_surveys_follow_fifo_ranks(base_all):
    from pyspark.sql import functions as F

    matched = base_all.where(F.col("orden_enc").isNotNull())
    assert matched.where(F.col("orden_enc") != F.col("orden_conv")).count() == 0


def test_dashboard_plan_has_no_python_or_cartesian(spark, sf01):
    df = conv.dashboard_base(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_odd_tables_run(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    from charla.jobs import rules

    base = conv.dashboard_base(spark, odd, days=None)
    assert base.count() == base.select("session_id", "message_date").distinct().count() > 0
    recs = rules.dashboard_records(spark, odd, None, None)
    assert recs.count() == base.where("expires_at IS NOT NULL").count()
    assert recs.count() == recs.select("id", "date").distinct().count()
    tags = rules.breakdown_tags(spark, odd)
    assert tags.count() == conv.session_day_history(spark, odd).count()


def test_results_do_not_depend_on_partitioning_or_order(spark, sf001):
    from pyspark.sql import functions as F

    from charla.jobs.common import overrides, sessions, surveys
    from charla.plans.dashboard import dashboard_base
    from charla.plans.flagship import with_sentiment

    raw, answers = sessions(spark, sf001), surveys(spark, sf001)
    shuffled_raw = raw.repartition(7).orderBy(F.rand(seed=3))
    shuffled_answers = answers.repartition(5).orderBy(F.rand(seed=4))
    cols = [c for c in with_sentiment(dashboard_base(raw, answers, "2026-12-31", None), None).columns if c != "fecha_carga"]
    one = with_sentiment(dashboard_base(raw, answers, "2026-12-31", None), overrides(spark, sf001))
    two = with_sentiment(dashboard_base(shuffled_raw, shuffled_answers, "2026-12-31", None), overrides(spark, sf001))
    assert _bag(one.select(*cols).collect()) == _bag(two.select(*cols).collect())


def test_sentiment_plan_runs_only_the_similarity_udf_in_python(spark, sf01):
    from charla.jobs import rules

    plan = rules.sentiment_table(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", ["dashboard_records", "report_period", "isn_by_sentiment", "survey_match_coverage"])
def test_documents_are_scanned_once(spark, sf001, job):
    from charla.jobs import rules

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused exchanges before it runs
    try:
        plan = getattr(rules, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum("FileScan" in line and "documento_json_crudo" in line for line in plan.splitlines()) == 1


def test_isn_by_sentiment_counts_matched_answers(spark, sf01):
    from charla.jobs import rules

    # the labels of all days, computed on their own, joined in plain Python
    labels = {(r["session_id"], r["message_date"]): r["sentiment"] for r in rules.sentiment_label(spark, sf01).collect()}
    scores = {}
    for r in conv.dashboard_base(spark, sf01, days=None).select("session_id", "message_date", "eval_ia").collect():
        if r["eval_ia"] is not None and 1 <= r["eval_ia"] <= 7:
            scores.setdefault(labels[r["session_id"], r["message_date"]], []).append(r["eval_ia"])
    got = {r["sentiment"]: (r["respuestas"], float(r["isn"])) for r in rules.isn_by_sentiment(spark, sf01).collect()}
    assert set(got) == set(scores)
    for label, (count, isn) in got.items():
        balance = sum((s >= 6) - (s <= 4) for s in scores[label])
        assert count == len(scores[label]) and abs(isn - 100 * balance / count) <= 0.0051


def test_each_document_is_parsed_once(spark, sf01):
    plan = conv.lookback_filter(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    # one parse of the document, one of its history text
    assert plan.count("from_json") == 2


@pytest.mark.parametrize("job", ["similar_messages", "breakdown_daily_counts", "breakdown_tags", "sentiment_table"])
def test_similarity_udf_runs_once(spark, sf01, job):
    from charla.jobs import rules

    plan = getattr(rules, job)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_the_base_parses_its_documents_once(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused exchanges before it runs
    try:
        plan = conv.dashboard_base(spark, sf001, days=None)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum("FileScan" in line and "documento_json_crudo" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("job", ["breakdown_sentiment_matrix", "sentiment_daily_mix"])
def test_each_transcript_is_searched_for_frustration_once(spark, sf001, job):
    from charla.jobs import rules

    plan = getattr(rules, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("no comprendo") == 1
