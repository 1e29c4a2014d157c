"""Tables that queries read by name, with declared and required columns.

A named table is an external Parquet table of the session's catalog; its files
lie in a folder that ``charla.sources.tables`` writes.  Spark keeps no NOT NULL
rule for such tables, so the required columns stand in a table property, and
``save_by_name`` holds every write to them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from charla.sources import tables

REQUIRED = "charla.required_columns"


def _quoted(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(spark: SparkSession, catalog: str, database: str, name: str) -> str:
    """``catalog.database.name``, or ``database.name`` where the session has no such catalog."""
    known = spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None or catalog == "spark_catalog"
    return _quoted(catalog, database, name) if known else _quoted(database, name)


def _describe(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    start = next((i for i, r in enumerate(rows) if r[0].startswith("# Detailed Table Information")), len(rows))
    return {r[0]: r[1] for r in rows[start:]}


def create_by_name(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    path: str,
    required: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> bool:
    """Create ``table`` with declared columns over the folder ``path`` if no such name exists.

    Returns whether it was created; an existing table keeps its columns, its
    rows and its folder.  Rows that ``path`` already holds can be read at once.
    """
    if spark.catalog.tableExists(table):
        return False
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rpartition('.')[0]}")
    tables.create_table(spark, path, schema, partition_by)
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    layout = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    rule = f"TBLPROPERTIES ({_text(REQUIRED)} = {_text(json.dumps(list(required)))})"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION {_text(path)} {rule}")
    refresh_name(spark, table)
    return True


def point_name(spark: SparkSession, table: str, schema: T.StructType, path: str, required: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Let ``table`` name the rows in ``path`` from now on.

    A view or an external table of that name is replaced, which deletes no
    stored rows; a table that owns its files is refused.
    """
    if spark.catalog.tableExists(table):
        kind = _describe(spark, table).get("Type")
        if kind not in ("VIEW", "EXTERNAL"):
            raise ValueError(f"{table} owns its files")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {table}")
    create_by_name(spark, table, schema, path, required, partition_by)


def refresh_name(spark: SparkSession, table: str) -> None:
    """Make the name show what its folder holds now."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def required_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns that no row of ``table`` may leave NULL."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return json.loads(found.get(REQUIRED, "[]"))


def save_by_name(df: DataFrame, table: str, mode: str, keys: Sequence[str] = ()) -> None:
    """Write rows to a named table: overwrite, append or merge on ``keys``.

    The columns are cast to the declared types.  A NULL in a required column
    fails the write and leaves the stored rows as they were.
    """
    spark = df.sparkSession
    columns = spark.catalog.listColumns(table)
    path = _describe(spark, table)["Location"]
    partition_by = [c.name for c in columns if c.isPartition]
    rows = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields])
    required = required_columns(spark, table)
    if mode == "merge":
        tables.upsert_table(rows, path, keys, partition_by, required)
    elif mode == "overwrite":
        tables.overwrite_table(tables.enforce_not_null(rows, required), path, partition_by)
    elif mode == "append":
        tables.append_table(tables.enforce_not_null(rows, required), path, partition_by)
    else:
        raise ValueError(f"unsupported write mode {mode!r}")
    refresh_name(spark, table)
