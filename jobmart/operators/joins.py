"""Joins whose strategy is decided on measured sizes.

Spark's planner estimates a side's size from its input files, which can
badly understate a side that explodes rows (one text into its words, say)
and lead it to broadcast a large table.  ``checked_broadcast_join`` writes
the side meant to be small to the shared checkpoint folder, measures the
written bytes, and broadcasts it only under a limit; above the limit both
sides are shuffled (sort-merge), and the large side is never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import scratch_path
from jobmart.sources import fs

# Largest written (compressed) size of a side that may be broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def materialize(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Write ``df`` under the checkpoint folder; return it read back and its size."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), fs.size_in_bytes(df.sparkSession, path)


def checked_broadcast_join(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when its
    measured size is under ``limit_bytes``, else with a sort-merge join."""
    small, size = materialize(small, "join-side")
    if size <= limit_bytes:
        return large.join(F.broadcast(small), on, how)
    return large.hint("merge").join(small, on, how)
