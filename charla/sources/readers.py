"""Reading inputs: Parquet datasets, catalog tables, SQL text, JSON-lines exports."""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charla.operators.messages import document, strict_json


def dataset_path(base: str, name: str) -> str:
    """Location of the Parquet dataset ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a named Parquet dataset; a missing dataset is an error.

    Spark itself raises for a missing path; names, order and types are as
    stored.
    """
    return spark.read.parquet(dataset_path(base, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name; an unknown name is an error."""
    return spark.table(name)


def sql_source(
    spark: SparkSession,
    sql_text: str,
    args: Mapping[str, Any] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Build a table from parameterised SQL text.

    Values are passed as bound parameters (``:name`` markers), never spliced
    into the text; ``views`` are registered as temporary views first.  SQL
    errors raise.
    """
    for view_name, frame in (views or {}).items():
        frame.createOrReplaceTempView(view_name)
    return spark.sql(sql_text, args=dict(args or {}))


def read_sql_file(path: str) -> str:
    """The text of a SQL file shipped with the library or given by path."""
    if not os.path.isabs(path):
        path = os.path.join(os.path.dirname(os.path.dirname(__file__)), "sql", path)
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def document_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Raw session rows from a JSON-lines export of the session documents.

    Each valid line whose top-level ``session_id`` is a string gives one row:
    that id and the whole line, unchanged.  Invalid lines give no row.
    """
    lines = spark.read.text(path, wholetext=False)
    # only the id is a variant (to tell text from numbers), so a line's size doesn't matter
    parsed = lines.select("value", strict_json(F.col("value"), "session_id: variant").alias("parsed"))
    found = parsed.select(document(F.col("parsed"))["session_id"].alias("id"), "value")
    session_id = F.when(F.schema_of_variant("id") == "STRING", F.try_variant_get("id", "$", "string"))
    return found.select(
        session_id.alias("session_id"), F.col("value").alias("documento_json_crudo")
    ).where(F.col("session_id").isNotNull())


# DuckDB statements of the plain reads (tables registered as views).
RAW_SESSIONS_SQL = "SELECT session_id, documento_json_crudo FROM chat_sessions"
SURVEY_ANSWERS_SQL = "SELECT * FROM survey_responses"
SURVEY_PREVIEW_SQL = "SELECT * FROM survey_responses ORDER BY IdRespuesta LIMIT 20"
SURVEY_ANSWERS_SINCE_SQL = (
    "SELECT * FROM survey_responses "
    "WHERE Fecha >= TIMESTAMPTZ '2026-12-01 00:00:00+00:00' AND AtencionIA = 'Si'"
)
SURVEY_LOAD_STAMP_SQL = (
    "SELECT *, TIMESTAMP '2027-01-01 06:00:00' AS fecha_carga FROM survey_responses"
)
