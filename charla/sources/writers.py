"""Exports: Parquet, CSV and JSON-lines datasets, plus a bounded preview.

Writes are spread over the frame's partitions (never forced into one file).
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean_name(name: str) -> str:
    """ASCII letters, digits and '_' only: accents folded, white space to '_'."""
    folded = unicodedata.normalize("NFD", name)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    folded = re.sub(r"\s+", "_", folded.strip())
    return re.sub(r"[^A-Za-z0-9_]", "", folded)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``clean_name``; two equal results are an error."""
    cleaned = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both clean to {new!r}")
        seen[new] = original
    return df.toDF(*cleaned)


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, for formats without nesting."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, nested)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # NULL is written as \N and an empty string as "", so both survive a
    # round trip (a bare empty field would read back as NULL).
    "nullValue": "\\N",
}
# A text that is itself \N (or a longer run of backslashes before N) gets one more backslash.
NULL_LIKE = r"^\\+N$"
# Values may hold line breaks, so a file can only be read whole, by one task:
# files get a bounded number of rows, however large the export is.
CSV_FILE_ROWS = 10_000
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "maxRecordsPerFile": str(CSV_FILE_ROWS)}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """';'-separated CSV with a header of cleaned names and no row-number column.

    Quotes are doubled, so values with ';', quotes, backslashes or line
    breaks round-trip with ``read_csv``; NULL is written as ``\\N``.
    """
    flat = clean_column_names(_flat(df))
    texts = {f.name for f in flat.schema if isinstance(f.dataType, T.StringType)}
    escaped = [
        F.when(F.col(c).rlike(NULL_LIKE), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
        for c in flat.columns
    ]
    flat.select(*escaped).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark, path: str) -> DataFrame:
    """Read a dataset written by ``write_csv``; every column is text."""
    stored = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return stored.select(*[
        F.when(F.col(f"`{c}`").rlike(NULL_LIKE), F.substring(F.col(f"`{c}`"), F.lit(2), F.length(F.col(f"`{c}`")))).otherwise(F.col(f"`{c}`")).alias(c)
        for c in stored.columns
    ])


def write_parquet(df: DataFrame, path: str, csv_twin: str | None = None) -> None:
    """Parquet with cleaned names, replacing an earlier dataset; optional CSV twin."""
    files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clean = clean_column_names(df).repartition(files)
    clean.write.mode("overwrite").parquet(path)
    if csv_twin:
        # The twin is written from the stored Parquet, not by recomputing the frame.
        write_csv(df.sparkSession.read.parquet(path), csv_twin)


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines: every field present (NULL as null), ISO dates, numeric decimals."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by ``write_json`` with a known schema."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def query_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows of a query; the query's own order decides which."""
    return df.limit(n)
