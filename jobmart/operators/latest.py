"""Keep one row per key: the greatest by an ordering.

``max(struct(...))`` is an ordinary aggregate, so Spark combines it map-side
before the shuffle.  Unlike a ``row_number`` window, a key with millions of
versions never has to be sorted inside one task.  Struct comparison is
field by field with nulls lowest, which is the ordering the callers want.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column],
    keep_cols: Sequence[str],
) -> DataFrame:
    """One row per key holding ``keep_cols`` of the row greatest by ``order``
    (compared left to right, nulls lowest), then by ``keep_cols`` themselves."""
    order_fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    keep_fields = [F.col(c).alias(c) for c in keep_cols]
    best = F.max(F.struct(*order_fields, *keep_fields)).alias("_best")
    rest = [F.col(f"_best.{c}").alias(c) for c in keep_cols if c not in key_cols]
    return df.groupBy(*key_cols).agg(best).select(*key_cols, *rest)
