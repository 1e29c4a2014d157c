"""Deletion of customers' conversations from the stored tables, on their request."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charla.sources.tables import append_table, delete_matching, read_table


def erase_sessions(requests: DataFrame, tables: Mapping[str, tuple[str, T.StructType]], report: str) -> DataFrame:
    """Delete all rows of the requested sessions; return the number of rows removed for each.

    ``requests`` has a column session_id; ids are compared exactly.  ``tables``
    gives for each count column the path and schema of a table partitioned by
    ``message_date``.  The counts are written to ``report``, a new table, before
    anything is deleted, so they outlast a run that is cut off.  Such a run can be
    repeated: it removes what is left.  All other rows stay as they are.
    """
    spark = requests.sparkSession
    ids = requests.select("session_id").where("session_id is not null").distinct()
    counts = ids
    for name, (path, schema) in tables.items():
        stored = read_table(spark, path, schema).groupBy("session_id").agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(stored, "session_id", "left")
    append_table(counts.select("session_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in tables]), report)
    done = read_table(spark, report)
    for path, schema in tables.values():
        delete_matching(spark, path, schema, done.select("session_id"), ["message_date"])
    return done
