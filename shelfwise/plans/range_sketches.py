"""Small stored summaries of what each market listed, which answer questions on any span of deliveries.

A theta sketch estimates how many distinct models went into it.  Sketches of several
deliveries can be merged, and two markets' sketches intersected, without reading any
line again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Base-2 logarithm of the hashes that a sketch keeps at most, 8 bytes each: counts beyond 16,384 are off by 0.8 % as a rule.
LOG_ENTRIES = 14


def store_range_sketches(lines: DataFrame, path: str) -> None:
    """Adds the deliveries that ``lines`` hold to the summaries at ``path``: a sketch for each market and arrival.

    A delivery comes with all its kept lines.  Storing one again replaces its
    summaries; those of others stay as they are.
    """
    (lines.groupBy("drop_id", "country_code", "received_at").agg(F.theta_sketch_agg("model_number", LOG_ENTRIES).alias("models"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("drop_id").parquet(path))


def range_overlap_estimates(spark: SparkSession, path: str, since: datetime | None = None, until: datetime | None = None, days: int = 90) -> DataFrame:
    """Estimated range sizes and shared models of every pair of markets, from the summaries alone.

    Counts files that arrived from ``since`` to ``until``, both included; by
    default the last ``days`` days up to the latest arrival.  There are as many
    pairs as markets allow, whatever the number of lines.
    """
    stored = spark.read.parquet(path)
    last = F.lit(until) if until is not None else F.lit(stored.agg(F.max("received_at")).scalar())
    first = F.lit(since) if since is not None else last - F.make_dt_interval(hours=F.lit(24 * days))
    ranges = (stored.withColumn("_last", last).where((F.col("received_at") >= first) & (F.col("received_at") <= F.col("_last")))
              .groupBy("country_code").agg(F.theta_union_agg("models", LOG_ENTRIES).alias("models")))
    side = lambda name: ranges.select(F.col("country_code").alias(f"market_{name}"), F.col("models").alias(f"_{name}"))
    return side("a").join(side("b"), F.col("market_a") < F.col("market_b")).select(
        "market_a", "market_b", F.theta_sketch_estimate("_a").alias("a_models"), F.theta_sketch_estimate("_b").alias("b_models"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("shared_models"))
