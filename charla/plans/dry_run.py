"""What a refresh would change in its tables, before anything is written."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.operators.messages import lookback_filter, unpack_messages
from charla.operators.surveys import eligible_surveys, isn_daily
from charla.plans.dashboard import dashboard_from_messages, sentiment_from_base
from charla.plans.refresh import refresh_spec_check
from charla.sources.tables import TemporaryTables, read_table

# Builds the rows of a target for its spec.
Builder = Callable[[Mapping[str, Any]], DataFrame]

NO_BUILDER = "constructor"
LOAD_TIME = "fecha_carga"


def builder_name(spec: Mapping[str, Any]) -> str | None:
    """What a spec calls its builder: its function, or the path of its query text."""
    return spec["python_function"] if spec["origen"] == "python" else spec["query_sql_path"]


def standard_builders(
    raw_sessions: DataFrame, surveys: DataFrame, overrides: DataFrame | None, as_of: str | _dt.date | None, base_days: int | None = 10,
    tables: TemporaryTables | None = None,
) -> dict[str, Builder]:
    """The library's builders by name, over the given inputs; add further ones to the result.

    A spec's ``where`` is its lookback in days; the labels come from a base of ``base_days``.
    With ``tables`` the unpacked messages are stored there, so the documents are
    parsed once and not for every target.
    """
    messages = unpack_messages(raw_sessions)
    if tables is not None:
        messages = tables.save(messages, "messages")

    def base(days):
        return dashboard_from_messages(lookback_filter(messages, as_of, days), surveys, as_of, days)

    def labels(spec):
        return sentiment_from_base(base(base_days), overrides, as_of, spec["where"])

    return {
        "dashboard_base": lambda spec: base(spec["where"]),
        "sentiment_table": labels,
        "queries/messages.sql": lambda spec: lookback_filter(messages, as_of, spec["where"]),
        "queries/isn_daily.sql": lambda spec: isn_daily(eligible_surveys(surveys, as_of, spec["where"])),
    }


def checked_specs(specs: DataFrame, builders: Mapping[str, Builder]) -> list[tuple[dict[str, Any], str | None]]:
    """Each spec with the problem that stops its refresh, if any."""
    problems = {r["nombre"]: r["problem"] for r in refresh_spec_check(specs).collect()}
    rows = [r.asDict() for r in specs.collect()]  # one row per target table
    return [(s, problems[s["nombre"]] or (None if builder_name(s) in builders else NO_BUILDER)) for s in rows]


def compare_rows(built: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """One row: how many built rows are new, changed or equal, and how many stored rows have no built one.

    Rows belong together if their ``keys`` are equal; a NULL in them equals nothing.
    The load time isn't compared.  Equal rows are counted before they are
    brought together by key, so nothing is joined.
    """
    columns = [c for c in stored.columns if c != LOAD_TIME]
    built = built.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in columns])
    sides = built.withColumn("_built", F.lit(1)).unionByName(stored.select(*columns).withColumn("_built", F.lit(0)))
    rows = sides.groupBy(*columns).agg(F.sum("_built").alias("built"), F.sum(1 - F.col("_built")).alias("stored"))
    # Rows with a NULL in their key are on their own: those built are new, those stored have no partner.
    is_known = F.lit(True)
    for key in keys:
        is_known = is_known & F.col(key).isNotNull()
    same = F.when(F.col("stored") > 0, F.col("built")).otherwise(0)
    by_key = rows.groupBy(*keys, is_known.alias("_known")).agg(
        F.sum("built").alias("built"), F.sum("stored").alias("stored"), F.sum(same).alias("same")
    )
    is_new = ~F.col("_known") | (F.col("stored") == 0)
    is_gone = ~F.col("_known") | (F.col("built") == 0)

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")

    return by_key.agg(
        total(is_new, F.col("built")).alias("nuevas"),
        total(~is_new, F.col("built") - F.col("same")).alias("cambiadas"),
        total(~is_new, F.col("same")).alias("iguales"),
        total(is_gone, F.col("stored")).alias("borradas"),
    )


def refresh_dry_run(specs: DataFrame, builders: Mapping[str, Builder], paths: Mapping[str, str]) -> DataFrame:
    """One row per spec: the rows its refresh would add, change, leave and delete, or its problem.

    ``paths`` has the stored table of each target; nothing is written to it.
    An append adds every row, and so does a refresh without a key.  Only an
    overwrite deletes rows.
    """
    spark = specs.sparkSession
    out = []
    for spec, problem in checked_specs(specs, builders):
        counts = (None,) * 4
        if problem is None:
            built, keys, mode = builders[builder_name(spec)](spec), list(spec["primary_key"] or []), spec["modo"].lower()
            stored = read_table(spark, paths[spec["nombre"]])
            if mode == "append" or not keys:
                counts = (built.count(), 0, 0, stored.count() if mode == "overwrite" else 0)
            else:
                new, changed, same, gone = compare_rows(built, stored, keys).first()
                counts = (new, changed, same, gone if mode == "overwrite" else 0)
        out.append((spec["nombre"], problem, *counts))
    return spark.createDataFrame(out, "nombre string, problema string, nuevas long, cambiadas long, iguales long, borradas long")
