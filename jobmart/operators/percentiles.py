"""Exact percentiles over a histogram.

Values are first counted per (group, value), so each group shrinks to its
distinct values before anything is ordered; a group holding a third of all
rows still reaches the window as one short histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: dict[str, float],
) -> DataFrame:
    """Per group, for each ``name -> q``, the smallest value v such that at
    least ``q`` of the group's rows have a value <= v (nulls ignored)."""
    hist = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*group_cols).orderBy(value_col)
    cum = hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_total", F.sum("_n").over(Window.partitionBy(*group_cols)))
    aggs = [
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col(value_col))).alias(name)
        for name, q in fractions.items()
    ]
    return cum.groupBy(*group_cols).agg(*aggs)
