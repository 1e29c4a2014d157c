"""Readers and writers: Parquet datasets, catalog tables, SQL, JSON lines, exports."""
