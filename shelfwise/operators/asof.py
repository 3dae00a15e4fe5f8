"""Join each row to the latest earlier row of another table.

A join on "not after" would pair every row with all earlier ones.  Here both tables
are sorted together by key and time and cut into ranges, so that a key with very many
rows is spread over tasks.  Each task carries the last row of the other table along;
where a range begins in the middle of a key, it begins with the last one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.graph import materialize


def latest_before(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, values: list[str]) -> DataFrame:
    """``left`` with the columns ``values`` of the row of ``right`` with equal ``keys`` and the latest ``right_time`` not after ``left_time``.

    Of several such rows the one with the largest ``values`` counts.  Rows of
    ``left`` without one, or with a null key or time, get nulls.
    """
    quotes = right.dropna(subset=[*keys, right_time]).select(
        *keys, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), F.struct(*values).alias("_value"))
    rows = left.select(*keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct("*").alias("_row"))
    order = ["_time", "_side", "_value"]
    sliced = materialize(quotes.unionByName(rows, allowMissingColumns=True).repartitionByRange(*keys, *order)
                         .withColumn("_slice", F.spark_partition_id()))
    so_far = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = sliced.select(*keys, "_slice", "_side", "_row", F.last("_value", ignorenulls=True).over(so_far).alias("_found")).where("_side = 1")
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(*keys, "_slice").agg(F.max(F.when(F.col("_side") == 0, F.struct("_time", "_value"))).alias("_last"))
               .select(*keys, "_slice", F.last("_last", ignorenulls=True).over(earlier)["_value"].alias("_carried")))
    # A null time sorts before all quotes, but a range may still begin with a carried one.
    value = F.when(F.col(f"_row.{left_time}").isNotNull(), F.coalesce("_found", "_carried"))
    return found.join(carried, [*keys, "_slice"], "left").select("_row.*", *[value[c].alias(c) for c in values])
