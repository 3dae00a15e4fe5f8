"""Exact medians per group without gathering a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a large share of the rows would land
in one task.  Here the distinct (group, value, count) rows are range-
partitioned on (group, value), which splits a large group over many tasks in
value order; each task computes running counts within its slice, the slice
totals (one row per group and slice) give each slice's offset, and the rows
holding the middle rank or ranks are kept.  The median is the middle value,
or the mean of the two middle values for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.graph import materialize


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """``keys`` plus the exact median of ``value`` (nulls ignored) per group, as ``out``."""
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    )
    # Range boundaries are sampled from the input, whose order after a shuffle is
    # not fixed; the slice ids are therefore materialised once so that every
    # branch below sees the same slices.
    ranged = materialize(counts.repartitionByRange(*keys, value).withColumn("_slice", F.spark_partition_id()))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_upto", F.sum("_c").over(in_slice)).withColumn(
        "_slice_total", F.sum("_c").over(Window.partitionBy(*keys, "_slice")))
    slices = local.select(*keys, "_slice", "_slice_total").distinct()
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = slices.select(
        *keys, "_slice",
        F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_total").over(whole).alias("_n"))
    placed = local.join(offsets, [*keys, "_slice"]).withColumn("_cum", F.col("_upto") + F.col("_offset"))
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    first = F.col("_cum") - F.col("_c")
    hit = ((first < low) & (low <= F.col("_cum"))) | ((first < high) & (high <= F.col("_cum")))
    return (
        placed.where(hit).groupBy(*keys)
        .agg(((F.min(value) + F.max(value)) / F.lit(2.0)).alias(out))
    )


def exact_median_all(df: DataFrame, value: str, out: str = "median") -> DataFrame:
    """One row: the exact median of ``value`` over all rows, computed as one group."""
    return exact_median(df.withColumn("_all", F.lit(1)), ["_all"], value, out).drop("_all")
