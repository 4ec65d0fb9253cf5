"""Top-k operators.

Per-group top-k runs ``row_number`` over a window partitioned by the group
and filtered on the rank, which Spark plans with a partial group limit
before the shuffle (``WindowGroupLimit``): each map task forwards at most k
rows per group, so a hot group cannot flood one reducer.  Inputs are
expected to be aggregated already, one row per (group, item).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.session import scratch_path


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by it)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order``, numbered 1..k.

    The limit runs first (a bounded ``TakeOrderedAndProject``), so the
    numbering window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def running_total(
    df: DataFrame, order: Sequence[Column], value: Column, total_col: str, partitions: int | None = None
) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including this one by
    ``order``, without moving the rows to one task.

    Rows are range-partitioned on the order, summed within their range, and
    shifted by the sums of the ranges before them (one row per range).  The
    ranged table is written to the shared checkpoint folder together with
    its range numbers, so both passes see the same ranges.  ``order`` should
    tell all rows apart, or ties are summed in any order.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "ranges")
    (
        df.withColumn("_value", value)
        .repartitionByRange(partitions, *order)
        .withColumn("_range", F.spark_partition_id())
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum("_value").alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        ranged.withColumn("_within", F.sum("_value").over(within))
        .join(F.broadcast(offsets), "_range")
        .withColumn(total_col, F.col("_offset") + F.col("_within"))
        .drop("_range", "_value", "_within", "_offset")
    )


def global_rank(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None, rank_col: str = "rank"
) -> DataFrame:
    """Number all rows 1..n by ``order`` without moving them to one task."""
    ranked = running_total(df, order, F.lit(1), rank_col, partitions)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
