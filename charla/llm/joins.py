"""Joins of rows to facts about their groups, whatever the groups' sizes are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST_GROUPS = 200


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each value of ``keys``.

    ``size`` is the column with a group's number of rows and ``total`` the
    number of all rows.  At most LARGEST_GROUPS groups can each hold more than
    that part of the rows, so these are broadcast, and their rows are spread
    over the other join's tasks.  The other groups grow with the data and are
    never broadcast.  ``how`` is inner or left.
    """
    values = [c for c in groups.columns if c not in keys]
    large = F.col(size) > total / LARGEST_GROUPS
    facts = F.struct(*values)
    found = rows.join(F.broadcast(groups.filter(large).select(*keys, facts.alias("_large"))), keys, "left")
    # 0 meets the other groups; rows that are done or have a NULL key get a number that meets nothing
    searching = F.col("_large").isNull()
    for key in keys:
        searching &= F.col(key).isNotNull()
    spread = F.when(searching, F.lit(0)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(10_000)) + 1)
    # (always 0, but not as a constant, which would drop out of the join's keys)
    others = groups.filter(~large).select(*keys, (F.col(size) < 0).cast("long").alias("_spread"), facts.alias("_small"))
    found = found.withColumn("_spread", spread.cast("long")).join(others.hint("merge"), [*keys, "_spread"], "left")
    found = found.withColumn("_facts", F.coalesce("_large", "_small"))
    if how == "inner":
        found = found.filter("_facts is not null")
    return found.select(*rows.columns, *[F.col(f"_facts.{c}").alias(c) for c in values])
