"""Jobs on service quality and on what the dashboard misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charla.jobs.common import ALL_DAYS, DEFAULT_AS_OF, messages, overrides, refresh_specs, sessions, surveys
from charla.jobs.conversations import conversation_days, survey_rank
from charla.jobs.io import base_backfill, dashboard_base_refresh
from charla.jobs.rules import decoded_conversations, typed_conversations
from charla.operators import quarantine, sentiment, service, surveys as survey_ops
from charla.operators.conversations import DAY_KEY, conversation_rank
from charla.operators.customers import customer_links as link_customers
from charla.operators.episodes import chat_episodes as split_chats
from charla.operators.messages import documents_updated_before
from charla.plans import dry_run
from charla.plans.dashboard import dashboard_base
from charla.plans.reconcile import reconcile_base
from charla.session import run_folder, use_utc
from charla.sources.readers import dataset_path
from charla.sources.tables import TemporaryTables, load_stamp, overwrite_table, read_table
from charla.streaming.waiting import start_waiting_customers, waiting_customers


def document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents that never reach the dashboard to a quarantine table, with the reason."""
    path = f"{run_folder(spark, 'document_quarantine')}/documentos_rechazados"
    rejected = quarantine.rejected_documents(sessions(spark, data_dir))
    overwrite_table(rejected, path)
    return read_table(spark, path, rejected.schema)


def base_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incrementally refreshed base table with a full rebuild, day by day."""
    return reconcile_base(dashboard_base_refresh(spark, data_dir), base_backfill(spark, data_dir))


def bot_response_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long customers waited for the bot's answer."""
    return service.bot_response_time_daily(conversation_days(spark, data_dir, DEFAULT_AS_OF, ALL_DAYS))


def recontact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many conversations the same customer followed up within a week."""
    return service.recontact_daily(conversation_days(spark, data_dir, DEFAULT_AS_OF, ALL_DAYS))


def claim_case_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim case, the time from the first data request to its creation."""
    return service.claim_case_latency(messages(spark, data_dir))


def monitor_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the monitoring session's probes and those that ended in an error."""
    return service.monitor_health_daily(sessions(spark, data_dir))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations, abandonment, claims and satisfaction per contact channel."""
    raw = sessions(spark, data_dir)
    base = dashboard_base(raw, surveys(spark, data_dir), DEFAULT_AS_OF, ALL_DAYS)
    return service.channel_scorecard(base, service.session_channels(raw))


def sentiment_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which label the rules would have given each conversation labelled by hand."""
    by_hand = overrides(spark, data_dir).select("session_id", F.col("sentiment").alias("etiqueta_manual"))
    rows = typed_conversations(spark, data_dir).join(by_hand, "session_id", "left_semi")
    labels = sentiment.sentiment_label(rows, None, None).join(by_hand, "session_id")
    return labels.groupBy("etiqueta_manual", F.col("sentiment").alias("etiqueta_regla")).agg(
        F.count(F.lit(1)).alias("conversaciones"), F.avg("confidence").alias("confianza_media")
    )


def answer_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each answer of the bot, how often it is given and how often it is the last the customer saw."""
    return service.answer_dropoff(decoded_conversations(spark, data_dir))


def chat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's messages as chats, split by an hour of silence."""
    return split_chats(messages(spark, data_dir))


def survey_time_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey answer with the conversation before it and the one it is paired with by rank."""
    days = conversation_days(spark, data_dir).select(*DAY_KEY, "fecha_inicio", "fecha_fin")
    return survey_ops.survey_time_match(survey_rank(spark, data_dir), days, conversation_rank(days))


def customer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's customer, recognised by the e-mail addresses and RUT numbers they gave."""
    return link_customers(messages(spark, data_dir), TemporaryTables(spark, run_folder(spark, "customer_links")))


def waiting_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sessions and list the customers who still wait for an answer."""
    use_utc(spark)
    folder = run_folder(spark, "waiting_customers_stream")
    query = start_waiting_customers(spark, dataset_path(data_dir, "chat_sessions"), f"{folder}/open_messages", f"{folder}/_checkpoint")
    query.awaitTermination()
    return waiting_customers(spark, f"{folder}/open_messages")


def refresh_dry_run(spark: SparkSession, data_dir: str, stored_as_of: str = "2026-12-27", seen_until: str = "2026-12-28") -> DataFrame:
    """Store every target as of an earlier day, then show what the next refresh would change.

    The stored tables know only the documents updated before ``seen_until``.
    """
    folder = run_folder(spark, "refresh_dry_run")
    specs, raw, answers, labels = refresh_specs(spark, data_dir), sessions(spark, data_dir), surveys(spark, data_dir), overrides(spark, data_dir)
    seen = documents_updated_before(raw, seen_until)
    earlier = dry_run.standard_builders(seen, answers, labels, stored_as_of, tables=TemporaryTables(spark, f"{folder}/_earlier"))
    paths = {}
    for spec, problem in dry_run.checked_specs(specs, earlier):
        if problem is None:
            paths[spec["nombre"]] = f"{folder}/{spec['nombre']}"
            overwrite_table(load_stamp(earlier[dry_run.builder_name(spec)](spec)), paths[spec["nombre"]])
    now = dry_run.standard_builders(raw, answers, labels, DEFAULT_AS_OF, tables=TemporaryTables(spark, f"{folder}/_now"))
    return dry_run.refresh_dry_run(specs, now, paths)
