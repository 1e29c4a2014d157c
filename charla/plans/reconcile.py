"""Compare two versions of the dashboard base, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charla.operators.conversations import DAY_KEY
from charla.schemas import DASHBOARD_BASE

# What depends on the lookback or the run, not on the conversation.
RUN_COLUMNS = ("orden_conv", "orden_enc", "fecha_carga")


def reconcile_base(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per day: stored and rebuilt conversations, missing, surplus and different ones.

    Of several stored rows of a conversation the newest counts.  Two rows
    differ if any column but the ranks and the load time does; NULL equals NULL.
    """
    values = [c for c in DASHBOARD_BASE.names if c not in (*DAY_KEY, *RUN_COLUMNS)]
    newest = Window.partitionBy(*DAY_KEY).orderBy(F.desc("fecha_carga"))
    stored = stored.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1")
    stored = stored.select(*DAY_KEY, F.struct(*values).alias("old"))
    both = stored.join(rebuilt.select(*DAY_KEY, F.struct(*values).alias("new")), list(DAY_KEY), "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.groupBy("message_date").agg(
        F.count_if(old).alias("almacenadas"),
        F.count_if(new).alias("reconstruidas"),
        F.count_if(~old).alias("faltantes"),
        F.count_if(~new).alias("sobrantes"),
        F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("distintas"),
    )
