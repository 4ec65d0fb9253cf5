"""A keyed table fed by a stream, written as one folder per micro-batch.

``foreachBatch`` writes every batch's changed rows to ``batch_id=<n>``,
replacing that folder.  Spark gives a re-executed batch the same id and
the same input, so a restart after a stop rewrites the same folder and
every batch lands exactly once.  The current table is, per key, the row of
the newest batch, picked with a map-side-combined ``max`` aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.latest import greatest_per_key
from jobmart.sources.sinks import write_table

BATCH_COLUMN = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch as its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current keyed table: per key, the row written by the newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    return greatest_per_key(log, list(keys), [F.col(BATCH_COLUMN)], values)


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every row appended by every batch, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)
