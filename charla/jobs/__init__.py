"""Ready-to-run jobs: each reads the input tables from a folder of Parquet
datasets (``<folder>/<table>.parquet``) and returns a DataFrame.

The default as-of date of the bundled jobs is the last day of the reporting
period the shipped tables cover; every job takes ``as_of`` and lookback
arguments to change it.
"""
