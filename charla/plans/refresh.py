"""Incremental refresh of the dashboard base and sentiment tables.

A run recomputes the last N days and upserts them; a failed step raises and
stops the run.  Each run stamps one ``fecha_carga``.  Targets are Parquet
tables partitioned by ``message_date``: the upsert key contains that column,
so a run rewrites only the days it recomputed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.plans.dashboard import dashboard_base, sentiment_from_base
from charla.schemas import (
    DASHBOARD_BASE,
    DASHBOARD_BASE_KEY,
    DASHBOARD_BASE_NOT_NULL,
    SENTIMENT,
    SENTIMENT_KEY,
    SENTIMENT_NOT_NULL,
)
from charla.sources.catalog import create_by_name, required_columns, table_name
from charla.sources.tables import (
    append_table,
    create_table,
    delete_outdated,
    enforce_not_null,
    load_stamp,
    overwrite_table,
    read_table,
    upsert_table,
)

# What the table declarations that specs name say: columns, and those that are never NULL.
DECLARED_TABLES = {
    "ddl/dashboard_base.sql": (DASHBOARD_BASE, DASHBOARD_BASE_NOT_NULL),
    "ddl/sentiment.sql": (SENTIMENT, SENTIMENT_NOT_NULL),
}

SOURCE_KINDS = ("python", "sql")
WRITE_MODES = ("overwrite", "append", "merge")


def refresh_spec_check(specs: DataFrame) -> DataFrame:
    """Check every refresh spec: full target name, normalised mode, and the
    first problem that would stop its refresh (source kind, mode, merge key).
    """
    mode = F.lower(F.col("modo"))
    problem = (
        F.when(~F.coalesce(F.col("origen").isin(*SOURCE_KINDS), F.lit(False)), F.lit("origen"))
        .when(~F.coalesce(mode.isin(*WRITE_MODES), F.lit(False)), F.lit("modo"))
        .when(
            (mode == "merge") & (F.coalesce(F.size("primary_key"), F.lit(0)) <= 0),
            F.lit("primary_key"),
        )
    )
    return specs.select(
        "nombre",
        F.concat_ws(".", "catalog", "schema", "nombre").alias("full_name"),
        "origen",
        mode.alias("modo"),
        F.col("where").cast("int").alias("lookback"),
        problem.alias("problem"),
        problem.isNull().alias("accepted"),
    )


def declared_type(kind: T.DataType) -> str:
    """A type as table declarations write it: ARRAY<STRUCT<role:STRING>>, DECIMAL(13,1)."""
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{declared_type(kind.elementType)}>"
    if isinstance(kind, T.StructType):
        return f"STRUCT<{','.join(f'{f.name}:{declared_type(f.dataType)}' for f in kind.fields)}>"
    return kind.simpleString().upper()


def create_targets(spark: SparkSession, specs: DataFrame, folder: str) -> DataFrame:
    """Create the missing target of every accepted spec whose declaration is known.

    Each can be read by its name, has the declared columns and refuses NULL in
    the required ones; its files lie under ``folder``.  Existing targets stay
    as they are.  Returns one row per column of each such target.
    """
    accepted = {r["nombre"]: r["full_name"] for r in refresh_spec_check(specs).where("accepted").collect()}
    out = []
    for spec in specs.where(F.col("sql_create_path").isin(*DECLARED_TABLES)).collect():
        if spec["nombre"] not in accepted:
            continue
        schema, required = DECLARED_TABLES[spec["sql_create_path"]]
        table, name = table_name(spark, spec["catalog"], spec["schema"], spec["nombre"]), accepted[spec["nombre"]]
        create_by_name(spark, table, schema, f"{folder}/{name}", required, layout_columns(spec.asDict(), schema.names))
        kinds, required, keys = dict(spark.table(table).dtypes), required_columns(spark, table), list(spec["primary_key"] or [])
        # Spark lists partition columns last; the declared order counts.
        for i, column in enumerate(sorted(kinds, key=[*schema.names, *kinds].index)):
            place = keys.index(column) + 1 if column in keys else None
            out.append((name, i + 1, column, declared_type(spark.table(table).schema[column].dataType), column in required, place))
    return spark.createDataFrame(out, "tabla string, posicion int, columna string, tipo string, obligatoria boolean, clave int")


def now_utc() -> _dt.datetime:
    """The current UTC time, as a naive timestamp for load stamps."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def save(
    df: DataFrame,
    path: str,
    mode: str,
    keys: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    not_null: Sequence[str] = (),
) -> None:
    """Save by write mode (case-insensitive): overwrite, append or merge."""
    mode = (mode or "").lower()
    if mode == "overwrite":
        overwrite_table(enforce_not_null(df, not_null), path, partition_by)
    elif mode == "append":
        append_table(enforce_not_null(df, not_null), path, partition_by)
    elif mode == "merge":
        if not keys:
            raise ValueError("merge needs key columns")
        upsert_table(df, path, keys, partition_by, not_null)
    else:
        raise ValueError(f"unsupported write mode {mode!r}")


def refresh_table(
    spark: SparkSession,
    spec: Mapping[str, Any],
    builders: Mapping[tuple[str, str], Callable[..., DataFrame]],
    path: str,
    partition_by: Sequence[str] = (),
    load_time: _dt.datetime | None = None,
    sql_loader: Callable[[str], str] | None = None,
    sql_args: Mapping[str, Any] | None = None,
    declared: Mapping[str, tuple[T.StructType, Sequence[str]]] = DECLARED_TABLES,
) -> DataFrame:
    """Build one table from its spec (a function or SQL), stamp it and save it.

    ``builders`` maps ``(python_path, python_function)`` to callables
    ``f(spark, spec)``.  SQL specs run their query text with bound
    parameters ``view`` (the spec's temporary view), ``dias`` (its lookback)
    and any ``sql_args``.  An unknown builder, source kind or mode raises.
    If ``declared`` has the spec's ``sql_create_path``, a missing table is
    created with that schema, and a NULL in one of its NOT NULL columns fails
    the run.  Returns the table as saved.
    """
    origen = spec.get("origen")
    mode = (spec.get("modo") or "").lower()
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported write mode {spec.get('modo')!r}")
    if origen == "python":
        key = (spec.get("python_path"), spec.get("python_function"))
        if key not in builders:
            raise ValueError(f"no builder registered for {key}")
        df = builders[key](spark, spec)
    elif origen == "sql":
        if sql_loader is None:
            raise ValueError("SQL sources need a sql_loader")
        args = {"view": spec.get("view_temp"), "dias": spec.get("where"), **dict(sql_args or {})}
        df = spark.sql(sql_loader(spec["query_sql_path"]), args=args)
    else:
        raise ValueError(f"unsupported source kind {origen!r}")
    stamped = load_stamp(df, load_time or now_utc())
    schema, not_null = declared.get(spec.get("sql_create_path"), (None, ()))
    if schema is not None:
        stamped = stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        create_table(spark, path, schema, partition_by)
    save(stamped, path, mode, spec.get("primary_key") or (), partition_by, not_null)
    return read_table(spark, path, schema)


def layout_columns(spec: Mapping[str, Any], columns: Sequence[str]) -> list[str]:
    """Partition columns of a spec: its ``partition_by`` when it names a column.

    A layout clause such as 'CLUSTER BY AUTO' is not a partition column.
    """
    value = spec.get("partition_by")
    return [value] if value and value in columns else []


def refresh_dashboard_base(
    raw_sessions: DataFrame,
    surveys: DataFrame,
    path: str,
    as_of: str | _dt.date | None = None,
    days: int | None = 10,
    key: Sequence[str] = DASHBOARD_BASE_KEY,
    load_time: _dt.datetime | None = None,
) -> None:
    """Recompute the last ``days`` days of the base table and upsert them."""
    spark = raw_sessions.sparkSession
    create_table(spark, path, DASHBOARD_BASE, ["message_date"])
    fresh = dashboard_base(raw_sessions, surveys, as_of, days, load_time or now_utc())
    upsert_table(fresh, path, key, ["message_date"], DASHBOARD_BASE_NOT_NULL)


def refresh_dashboard_base_from_messages(
    spark: SparkSession,
    message_table: str,
    surveys: DataFrame,
    path: str,
    as_of: str | _dt.date | None = None,
    days: int | None = 10,
    key: Sequence[str] = DASHBOARD_BASE_KEY,
    load_time: _dt.datetime | None = None,
) -> None:
    """Like ``refresh_dashboard_base``, from the message table the ingest
    stream keeps (partitioned by ``message_date``): only the partitions of
    the lookback are read, and no document is parsed again.
    """
    from charla.operators.messages import lookback_filter, lookback_start
    from charla.plans.dashboard import dashboard_from_messages
    from charla.schemas import MESSAGES

    stored_schema = T.StructType([*MESSAGES.fields, T.StructField("message_date", T.DateType())])
    stored = spark.read.schema(stored_schema).parquet(message_table)
    start = lookback_start(as_of, days)
    if start is not None:
        stored = stored.where(F.col("message_date") >= F.lit(start))
    messages = lookback_filter(stored.select(*MESSAGES.names), as_of, days)
    create_table(spark, path, DASHBOARD_BASE, ["message_date"])
    fresh = dashboard_from_messages(messages, surveys, as_of, days, load_time or now_utc())
    upsert_table(fresh, path, key, ["message_date"], DASHBOARD_BASE_NOT_NULL)


def refresh_sentiment(
    spark: SparkSession,
    base_path: str,
    overrides: DataFrame | None,
    path: str,
    as_of: str | _dt.date | None = None,
    days: int | None = 3,
    key: Sequence[str] = SENTIMENT_KEY,
    load_time: _dt.datetime | None = None,
) -> None:
    """Label the last ``days`` days of the stored base table and upsert the labels."""
    base = read_table(spark, base_path, DASHBOARD_BASE)
    labels = load_stamp(sentiment_from_base(base, overrides, as_of, days), load_time or now_utc())
    create_table(spark, path, SENTIMENT, ["message_date"])
    upsert_table(labels.select(*SENTIMENT.names), path, key, ["message_date"], SENTIMENT_NOT_NULL)


def daily_refresh(
    raw_sessions: DataFrame,
    surveys: DataFrame,
    overrides: DataFrame | None,
    base_path: str,
    sentiment_path: str,
    as_of: str | _dt.date | None = None,
    base_days: int | None = 10,
    sentiment_days: int | None = 3,
) -> None:
    """The scheduled run: the base table first, then sentiment from the stored base."""
    spark = raw_sessions.sparkSession
    refresh_dashboard_base(raw_sessions, surveys, base_path, as_of, base_days)
    refresh_sentiment(spark, base_path, overrides, sentiment_path, as_of, sentiment_days)


def refresh_and_clean(
    raw_sessions: DataFrame,
    surveys: DataFrame,
    overrides: DataFrame | None,
    base_path: str,
    sentiment_path: str,
    as_of: str | _dt.date | None = None,
    base_days: int | None = 10,
    sentiment_days: int | None = 3,
    load_time: _dt.datetime | None = None,
) -> None:
    """``daily_refresh``, after which each conversation has one row in either table.

    The merge keys contain the first message's time and the label, so a
    conversation that changed leaves its older row behind.  After each upsert
    the rows with an older load time than another of their conversation are
    deleted, from the base table before it is labelled.
    """
    spark = raw_sessions.sparkSession
    conversation, day = ("session_id", "message_date"), ["message_date"]
    refresh_dashboard_base(raw_sessions, surveys, base_path, as_of, base_days, load_time=load_time)
    delete_outdated(spark, base_path, DASHBOARD_BASE, conversation, "fecha_carga", day)
    refresh_sentiment(spark, base_path, overrides, sentiment_path, as_of, sentiment_days, load_time=load_time)
    delete_outdated(spark, sentiment_path, SENTIMENT, conversation, "fecha_carga", day)


def backfill_dashboard_base(
    raw_sessions: DataFrame,
    surveys: DataFrame,
    path: str,
    as_of: str | _dt.date | None = None,
    load_time: _dt.datetime | None = None,
) -> None:
    """Rebuild the whole base from all history and replace the table.

    With no lookback, conversation and survey ranks count from each
    session's and user's first day, so they are stable.
    """
    full = dashboard_base(raw_sessions, surveys, as_of, None, load_time or now_utc())
    overwrite_table(enforce_not_null(full, DASHBOARD_BASE_NOT_NULL), path, ["message_date"])


# DuckDB statement of the spec check.
REFRESH_SPEC_CHECK_SQL = r"""
WITH s AS (
  SELECT nombre, catalog || '.' || "schema" || '.' || nombre AS full_name, origen,
         lower(modo) AS modo, "where" AS lookback, primary_key
  FROM refresh_specs
), p AS (
  SELECT *, CASE
      WHEN origen IS NULL OR origen NOT IN ('python', 'sql') THEN 'origen'
      WHEN modo IS NULL OR modo NOT IN ('overwrite', 'append', 'merge') THEN 'modo'
      WHEN modo = 'merge' AND coalesce(len(primary_key), 0) = 0 THEN 'primary_key'
    END AS problem
  FROM s
)
SELECT nombre, full_name, origen, modo, CAST(lookback AS INTEGER) AS lookback, problem,
       problem IS NULL AS accepted
FROM p
"""
