"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmart.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back: what
    follows starts from files, whichever executors are lost."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
