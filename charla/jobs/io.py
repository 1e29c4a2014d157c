"""Jobs over sources, sinks and tables.  Jobs that write put their output in
a fresh folder under the session's shared root and return what they read
back."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession

from charla.jobs.common import DEFAULT_AS_OF, overrides, refresh_specs, sessions, surveys
from charla.plans import dashboard as db
from charla.plans import refresh as rf
from charla.schemas import DASHBOARD_BASE, MESSAGES, SENTIMENT
from charla.session import run_folder, use_utc
from charla.sources import readers, writers
from charla.sources.catalog import point_name, table_name
from charla.sources.tables import read_table


def table_scan(spark: SparkSession, data_dir: str, name: str = "chat_sessions") -> DataFrame:
    """Read the raw sessions through the catalog, by name."""
    use_utc(spark)
    sessions(spark, data_dir).createOrReplaceTempView(name)
    return readers.table_scan(spark, name)


def sql_source(spark: SparkSession, data_dir: str, desde: str = "2026-12-01 00:00:00", flag: str = "Si") -> DataFrame:
    """Survey answers since ``desde`` with an attention flag, by bound SQL parameters."""
    use_utc(spark)
    text = readers.read_sql_file("survey_answers_since.sql")
    return readers.sql_source(
        spark,
        text,
        args={"view": "survey_responses", "desde": _dt.datetime.fromisoformat(desde), "flag": flag},
        views={"survey_responses": surveys(spark, data_dir)},
    )


def parquet_scan(spark: SparkSession, data_dir: str, name: str = "survey_responses") -> DataFrame:
    """Read a named Parquet dataset under the data folder."""
    use_utc(spark)
    return readers.read_dataset(spark, data_dir, name)


def query_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` survey answers in response-id order."""
    use_utc(spark)
    text = readers.read_sql_file("survey_answers_by_id.sql")
    query = readers.sql_source(
        spark, text, args={"view": "survey_responses"}, views={"survey_responses": surveys(spark, data_dir)}
    )
    return writers.query_preview(query, n)


def parquet_export(spark: SparkSession, data_dir: str, csv_twin: bool = True) -> DataFrame:
    """Export the dashboard base (10-day lookback) as Parquet, with a CSV twin."""
    base = db.dashboard_base(sessions(spark, data_dir), surveys(spark, data_dir), DEFAULT_AS_OF, 10)
    folder = run_folder(spark, "parquet_export")
    writers.write_parquet(base, f"{folder}/t_conv_dashboard_base", f"{folder}/t_conv_dashboard_base_csv" if csv_twin else None)
    return read_table(spark, f"{folder}/t_conv_dashboard_base", DASHBOARD_BASE)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sessions as ';' CSV and read the files back as text."""
    folder = run_folder(spark, "csv_export")
    writers.write_csv(sessions(spark, data_dir), f"{folder}/chat_sessions_csv")
    return writers.read_csv(spark, f"{folder}/chat_sessions_csv")


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard records as JSON lines and read them back."""
    from charla.jobs.rules import dashboard_records

    records = dashboard_records(spark, data_dir)
    folder = run_folder(spark, "json_export")
    writers.write_json(records, f"{folder}/dashboard_records")
    return writers.read_json(spark, f"{folder}/dashboard_records", records.schema)


def load_stamp(spark: SparkSession, data_dir: str, load_time: str | None = "2027-01-01 06:00:00") -> DataFrame:
    """Survey answers stamped with the scheduled load time (None: now)."""
    from charla.sources.tables import load_stamp as stamp

    return stamp(surveys(spark, data_dir), load_time)


def refresh_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every refresh spec before a run."""
    return rf.refresh_spec_check(refresh_specs(spark, data_dir))


def report_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report data beside the exported dashboard records (JSON)."""
    from charla.jobs.rules import dashboard_records
    from charla.plans.report import report_dataset as build

    folder = run_folder(spark, "report_dataset")
    return build(dashboard_records(spark, data_dir), surveys(spark, data_dir), folder)


def dashboard_base_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two base refreshes (as of 2026-12-21, then 2026-12-31) into a new table."""
    folder = run_folder(spark, "dashboard_base_refresh")
    path = f"{folder}/t_conv_dashboard_base"
    raw, answers = sessions(spark, data_dir), surveys(spark, data_dir)
    for as_of in ("2026-12-21", DEFAULT_AS_OF):
        rf.refresh_dashboard_base(raw, answers, path, as_of, 10)
    return read_table(spark, path, DASHBOARD_BASE)


def _refreshed_base(spark: SparkSession, data_dir: str) -> str:
    folder = run_folder(spark, "base")
    path = f"{folder}/t_conv_dashboard_base"
    raw, answers = sessions(spark, data_dir), surveys(spark, data_dir)
    for as_of in ("2026-12-21", DEFAULT_AS_OF):
        rf.refresh_dashboard_base(raw, answers, path, as_of, 10)
    return path


def sentiment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the last 3 days of a refreshed base table into a new sentiment table."""
    base_path = _refreshed_base(spark, data_dir)
    path = f"{run_folder(spark, 'sentiment_refresh')}/t_conv_sentimiento"
    rf.refresh_sentiment(spark, base_path, overrides(spark, data_dir), path, DEFAULT_AS_OF, 3)
    return read_table(spark, path, SENTIMENT)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run for one as-of date, starting with neither table."""
    folder = run_folder(spark, "daily_refresh")
    base_path, path = f"{folder}/t_conv_dashboard_base", f"{folder}/t_conv_sentimiento"
    rf.daily_refresh(
        sessions(spark, data_dir), surveys(spark, data_dir), overrides(spark, data_dir),
        base_path, path, DEFAULT_AS_OF, 10, 3,
    )
    return read_table(spark, path, SENTIMENT)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing refresh targets and list their columns."""
    return rf.create_targets(spark, refresh_specs(spark, data_dir), run_folder(spark, "table_create"))


def refresh_cleanup(spark: SparkSession, data_dir: str, seen_until: str = "2026-12-28") -> DataFrame:
    """Refresh both tables twice, so that conversations change in between, without outdated rows.

    The first run knows only the documents updated before ``seen_until``.
    Returns the stored conversations with their labels.
    """
    from charla.operators.messages import documents_updated_before

    folder = run_folder(spark, "refresh_cleanup")
    base_path, labels_path = f"{folder}/t_conv_dashboard_base", f"{folder}/t_conv_sentimiento"
    raw, answers, labels = sessions(spark, data_dir), surveys(spark, data_dir), overrides(spark, data_dir)
    rf.refresh_and_clean(documents_updated_before(raw, seen_until), answers, labels, base_path, labels_path, DEFAULT_AS_OF, None, None)
    rf.refresh_and_clean(raw, answers, labels, base_path, labels_path, DEFAULT_AS_OF, 30, 30)
    base = read_table(spark, base_path, DASHBOARD_BASE).select(
        "session_id", "message_date", "primer_timestamp", "cantidad_mensajes", "tipo_sesion", "estado_reclamo", "eval_ia", "isn"
    )
    found = read_table(spark, labels_path, SENTIMENT).select("session_id", "message_date", "sentiment", "confidence")
    return base.join(found, ["session_id", "message_date"], "left")


def base_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole base from all history, replacing the table."""
    path = f"{run_folder(spark, 'base_backfill')}/t_conv_dashboard_base"
    rf.backfill_dashboard_base(sessions(spark, data_dir), surveys(spark, data_dir), path, DEFAULT_AS_OF)
    return read_table(spark, path, DASHBOARD_BASE)


def session_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sessions into a message table and read it back."""
    from charla.sources.readers import dataset_path
    from charla.streaming.jobs import start_session_ingest

    use_utc(spark)
    folder = run_folder(spark, "session_ingest_stream")
    query = start_session_ingest(
        spark, dataset_path(data_dir, "chat_sessions"), f"{folder}/messages", f"{folder}/_checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/messages").select(*MESSAGES.names)


def base_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw sessions and keep the base table current; read it back."""
    from charla.sources.readers import dataset_path
    from charla.streaming.jobs import start_base_refresh

    use_utc(spark)
    folder = run_folder(spark, "base_stream_refresh")
    query = start_base_refresh(
        spark, dataset_path(data_dir, "chat_sessions"), surveys(spark, data_dir),
        f"{folder}/t_conv_dashboard_base", f"{folder}/_checkpoint", DEFAULT_AS_OF,
    )
    query.awaitTermination()
    return read_table(spark, f"{folder}/t_conv_dashboard_base", DASHBOARD_BASE)


def survey_isn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the survey answers into a daily satisfaction table; read it back."""
    from charla.schemas import ISN_DAY
    from charla.sources.readers import dataset_path
    from charla.streaming.jobs import start_survey_isn

    use_utc(spark)
    folder = run_folder(spark, "survey_isn_stream")
    query = start_survey_isn(
        spark, dataset_path(data_dir, "survey_responses"), f"{folder}/isn_diario", f"{folder}/_checkpoint"
    )
    query.awaitTermination()
    return read_table(spark, f"{folder}/isn_diario", ISN_DAY).orderBy("fecha")


def isn_breakdown(spark: SparkSession, data_dir: str, fecha_desde: str = "2026-10-01", fecha_hasta: str = "2026-12-31") -> DataFrame:
    """Per day in an inclusive range: answers by satisfaction band and the ISN."""
    from charla.operators.surveys import isn_breakdown as breakdown

    return breakdown(surveys(spark, data_dir), fecha_desde, fecha_hasta)


def isn_total(spark: SparkSession, data_dir: str, fecha_desde: str = "2026-10-01", fecha_hasta: str = "2026-12-31") -> DataFrame:
    """Period totals by satisfaction band and the period's ISN."""
    from charla.operators.surveys import isn_total as total

    return total(isn_breakdown(spark, data_dir, fecha_desde, fecha_hasta))


def table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every refresh spec that passes its check, in spec order, into new tables.

    Python specs dispatch to the library's builders (dashboard base; the
    sentiment table from the stored base); SQL specs run the shipped query
    text over their temporary view (raw sessions are exposed unpacked, one
    row per message).  Saved tables can then be read as ``schema.nombre`` in
    the session's catalog.  Returns one row per spec: its target, mode, rows
    after the run, and the problem that kept it from running, if any.
    """
    from charla.operators.messages import unpack_messages
    from charla.sources.readers import read_sql_file

    use_utc(spark)
    folder = run_folder(spark, "table_refresh")
    specs = refresh_specs(spark, data_dir)
    checks = {r["nombre"]: r for r in rf.refresh_spec_check(specs).collect()}
    raw, answers, labels = sessions(spark, data_dir), surveys(spark, data_dir), overrides(spark, data_dir)
    paths = {r["nombre"]: f"{folder}/{r['full_name']}" for r in checks.values()}
    spec_rows = specs.collect()
    # The sentiment builder reads the incremental base table: the accepted
    # merge spec built by the dashboard-base function.
    base_spec = next(
        (
            r["nombre"]
            for r in spec_rows
            if checks[r["nombre"]]["accepted"]
            and (r["python_path"], r["python_function"]) == ("jobs.base", "dashboard_base")
            and checks[r["nombre"]]["modo"] == "merge"
        ),
        None,
    )

    def build_base(session, spec):
        return db.dashboard_base(raw, answers, DEFAULT_AS_OF, spec.get("where"))

    def build_sentiment(session, spec):
        base = read_table(session, paths[base_spec], DASHBOARD_BASE)
        return db.sentiment_from_base(base, labels, DEFAULT_AS_OF, spec.get("where"))

    builders = {("jobs.base", "dashboard_base"): build_base, ("jobs.sentiment", "sentiment_table"): build_sentiment}
    views = {"raw.bot.chat_sessions": unpack_messages(raw), "raw.survey.responses": answers}
    ordered = sorted(spec_rows, key=lambda r: (r["python_function"] != "dashboard_base", r["nombre"]))
    out = []
    for row in ordered:
        spec = row.asDict()
        check = checks[spec["nombre"]]
        rows = None
        problem = check["problem"]
        if problem is None and spec["origen"] == "python" and (spec["python_path"], spec["python_function"]) not in builders:
            problem = "python_function"
        if problem is None:
            if spec["origen"] == "sql":
                views[spec["origen_datos"]].createOrReplaceTempView(spec["view_temp"])
            columns = DASHBOARD_BASE.names
            table = rf.refresh_table(
                spark, spec, builders, paths[spec["nombre"]],
                partition_by=rf.layout_columns(spec, columns),
                sql_loader=lambda p: read_sql_file(os.path.basename(p)),
                sql_args={"as_of": DEFAULT_AS_OF},
            )
            rows = table.count()
            name = table_name(spark, spec["catalog"], spec["schema"], spec["nombre"])
            _, required = rf.DECLARED_TABLES.get(spec["sql_create_path"], (None, ()))
            point_name(spark, name, table.schema, paths[spec["nombre"]], required, rf.layout_columns(spec, columns))
        out.append((spec["nombre"], check["full_name"], check["modo"], rows, problem))
    return spark.createDataFrame(
        out, "nombre string, full_name string, modo string, filas bigint, problem string"
    )
