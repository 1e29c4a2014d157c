"""The data behind the sentiment report.

The report covers the period of its records: one row with the record count,
the first and last record date, the daily satisfaction breakdown of that
period and its totals.  The period is a one-row aggregate; it is read on the
driver so the survey scan gets the date range as a pushed-down filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charla.functions.numbers import percent_half_up
from charla.operators.surveys import daily_bands, eligible_surveys
from charla.plans.dashboard import report_period
from charla.sources.writers import read_json, write_json


def report_frame(
    records: DataFrame,
    surveys: DataFrame | None,
    daily: DataFrame | None = None,
    include_isn: bool = True,
) -> DataFrame:
    """One row: conversaciones, fecha_desde, fecha_hasta, por_dia, total, disponible.

    The daily satisfaction comes from ``surveys`` over the records' period,
    or from ``daily`` (rows shaped like ``isn_breakdown``) when the caller
    supplies it; ``include_isn=False`` leaves it out (empty ``por_dia``,
    zero totals, ``disponible`` false).
    """
    period = report_period(records).first()
    start, end = period["fecha_desde"], period["fecha_hasta"]
    if daily is None:
        if not include_isn or surveys is None or start is None or end is None:
            in_range = eligible_surveys(surveys if surveys is not None else _no_surveys(records), days=None)
            in_range = in_range.where(F.lit(False))
        else:
            in_range = eligible_surveys(surveys, days=None).where(
                (F.col("Fecha") >= F.lit(start).cast("timestamp"))
                & (F.col("Fecha") < F.lit(end + _dt.timedelta(days=1)).cast("timestamp"))
            )
        daily = daily_bands(in_range)
    elif not include_isn or start is None or end is None:
        daily = daily.where(F.lit(False))
    else:
        daily = daily.where(F.col("fecha").between(F.lit(start), F.lit(end)))
    band_sums = [
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("total_respuestas", "satisfecho_6_7", "neutro_5", "insatisfecho_1_4")
    ]
    # One global aggregate: always exactly one row, and the daily list holds
    # at most one element per calendar day of the period.
    summary = daily.agg(
        F.sort_array(
            F.collect_list(
                F.struct("fecha", "total_respuestas", "satisfecho_6_7", "insatisfecho_1_4", "neutro_5", "isn_pct")
            )
        ).alias("por_dia"),
        *band_sums,
    )
    total = F.struct(
        "total_respuestas",
        "satisfecho_6_7",
        "neutro_5",
        "insatisfecho_1_4",
        percent_half_up(
            F.col("satisfecho_6_7") - F.col("insatisfecho_1_4"), F.col("total_respuestas")
        ).alias("isn_pct"),
    )
    return summary.select(
        F.lit(period["conversaciones"]).cast("bigint").alias("conversaciones"),
        F.lit(start).cast("date").alias("fecha_desde"),
        F.lit(end).cast("date").alias("fecha_hasta"),
        "por_dia",
        total.alias("total"),
        (F.col("total_respuestas") > 0).alias("disponible"),
    )


def _no_surveys(records: DataFrame) -> DataFrame:
    from charla.schemas import SURVEYS

    return records.sparkSession.createDataFrame([], SURVEYS)


def report_dataset(
    records: DataFrame,
    surveys: DataFrame | None,
    folder: str,
    daily: DataFrame | None = None,
    include_isn: bool = True,
) -> DataFrame:
    """Write the records and the report data as JSON under ``folder``; return the report row.

    The records are written first and the period is read from the written
    records, so the records plan runs once.
    """
    spark = records.sparkSession
    write_json(records, f"{folder}/records")
    stored = read_json(spark, f"{folder}/records", records.schema)
    report = report_frame(stored, surveys, daily, include_isn)
    write_json(report, f"{folder}/report")
    return read_json(spark, f"{folder}/report", report.schema)
