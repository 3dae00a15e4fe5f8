"""Grains that the reports collapse the processed catalogue to.

A model repeats within a market once per size, and delivered lines repeat, so
each report first reduces rows to the grain it is about.  Each grain is a
``distinct`` over a few columns: Catalyst prunes the scan to those columns and
the distinct is a hash aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import is_truthy


def price_points(df: DataFrame) -> DataFrame:
    """Distinct (country_code, model_number, current_price_usd) with a known dollar price.

    A model sold at two prices in one market gives two points.
    """
    return (
        df.where(F.col("current_price_usd").isNotNull())
        .select("country_code", "model_number", "current_price_usd")
        .distinct()
    )


def market_models(df: DataFrame) -> DataFrame:
    """Distinct (country_code, model_number): the market's range."""
    return df.select("country_code", "model_number").distinct()


def markdown_points(df: DataFrame) -> DataFrame:
    """Distinct (country_code, model_number, discount_percent) of rows on sale with a discount above 0."""
    return (
        df.where(is_truthy(F.col("is_on_sale")) & (F.col("discount_percent") > 0))
        .select("country_code", "model_number", "discount_percent")
        .distinct()
    )


def saving_points(df: DataFrame) -> DataFrame:
    """Distinct (country_code, model_number, price_usd, current_price_usd) on sale, with the saving.

    ``discount_amount_usd`` is the unrounded difference of the two dollar
    prices, so 129.99 - 99.99 can rank above 100 - 70.
    """
    return (
        df.where(is_truthy(F.col("is_on_sale"))
                 & F.col("price_usd").isNotNull() & F.col("current_price_usd").isNotNull())
        .select("country_code", "model_number", "price_usd", "current_price_usd")
        .distinct()
        .withColumn("discount_amount_usd", F.col("price_usd") - F.col("current_price_usd"))
    )


def min_price_per_model(df: DataFrame, positive: bool = False) -> DataFrame:
    """(country_code, model_number, m): the smallest dollar selling price of the model in the market."""
    cond = F.col("current_price_usd").isNotNull()
    if positive:
        cond = cond & (F.col("current_price_usd") > 0)
    return (
        df.where(cond).groupBy("country_code", "model_number")
        .agg(F.min("current_price_usd").alias("m"))
    )
