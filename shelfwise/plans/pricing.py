"""Pricing reports: price levels, cross-market gaps, bands and dispersion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import half_up_ratio, to_units
from shelfwise.operators.grains import min_price_per_model, price_points
from shelfwise.operators.quantiles import exact_median, exact_median_all

BAND_LABELS = ("1. budget", "2. mid-range", "3. premium")


def market_price_level(df: DataFrame) -> DataFrame:
    """Which market is dearest: mean dollar selling price of each market's price points.

    ``total_unique_models`` counts price points, so a model with two prices in
    a market counts twice.  The mean is exact and rounded half up to cents.
    Markets without a rate have no dollar price and so no row.
    """
    return (
        price_points(df)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("total_unique_models"),
             F.sum(to_units(F.col("current_price_usd"), 2)).alias("_cents"))
        .select("country_code", "total_unique_models",
                half_up_ratio(F.col("_cents"), F.col("total_unique_models") * 100, 2).alias("avg_price_usd"))
        .orderBy(F.desc("avg_price_usd"), "country_code")
    )


def price_gaps(df: DataFrame, min_points: int = 10, k: int = 5) -> DataFrame:
    """Widely sold models with the largest gap between their dearest and cheapest price points.

    ``countries_sold_in`` counts price points, not markets.  The top-k is a
    ``TakeOrderedAndProject``: each task keeps its k best, so no full sort.
    """
    return (
        price_points(df)
        .groupBy("model_number")
        .agg(F.count(F.lit(1)).alias("countries_sold_in"),
             F.max("current_price_usd").alias("max_price_usd"),
             F.min("current_price_usd").alias("min_price_usd"))
        .where(F.col("countries_sold_in") >= min_points)
        .withColumn("price_gap_usd", F.col("max_price_usd") - F.col("min_price_usd"))
        .orderBy(F.desc("price_gap_usd"), "model_number")
        .limit(k)
    )


def most_priced_model(df: DataFrame) -> DataFrame:
    """One row: the model with the most price points, the smallest model number on ties."""
    return (
        price_points(df).groupBy("model_number").count()
        .orderBy(F.desc("count"), "model_number").limit(1)
        .select("model_number")
    )


def rows_of_model(df: DataFrame, model: str | None) -> DataFrame:
    """Rows of one model (exact text); the default model is ``most_priced_model``.

    A given model becomes a filter that reaches the Parquet scan; the default
    is a join with a one-row table, broadcast because its size is fixed.
    """
    if model is not None:
        return df.where(F.col("model_number") == F.lit(model))
    return df.join(F.broadcast(most_priced_model(df)), "model_number")


def model_prices(df: DataFrame, model: str | None = None) -> DataFrame:
    """Every distinct dollar selling price of one model in every market that prices it."""
    return (
        rows_of_model(df, model)
        .where(F.col("current_price_usd").isNotNull())
        .select("country_code", "model_number", "current_price_usd")
        .distinct()
        .orderBy(F.desc("current_price_usd"), "country_code")
    )


def price_band(price, low: float = 50, high: float = 120, labels=BAND_LABELS):
    """Budget below ``low``, mid-range from ``low`` to ``high`` with both ends, premium above."""
    return (F.when(price < F.lit(low), F.lit(labels[0]))
            .when(price.between(F.lit(low), F.lit(high)), F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def price_band_mix(df: DataFrame, low: float = 50, high: float = 120, labels=BAND_LABELS) -> DataFrame:
    """Band mix of every market's (model, dollar price) points with their shares.

    The share denominator is a window over a market's at most three band rows.
    """
    pts = (
        df.where(F.col("current_price_usd").isNotNull())
        .select("country_code", "model_number", "current_price_usd").distinct()
    )
    counts = (
        pts.groupBy("country_code", price_band(F.col("current_price_usd"), low, high, labels).alias("price_segment"))
        .agg(F.count(F.lit(1)).alias("total_models"))
    )
    total = F.sum("total_models").over(Window.partitionBy("country_code"))
    return (
        counts.select("country_code", "price_segment", "total_models",
                      half_up_ratio(F.col("total_models") * 100, total, 1).alias("percentage"))
        .orderBy("country_code", "price_segment")
    )


def price_segments(df: DataFrame, market: str = "VN", low: float = 50, high: float = 120,
                   labels=BAND_LABELS) -> DataFrame:
    """One market's mix of budget, mid-range and premium price points.

    The market filter reaches the scan (and prunes market partitions of a
    published table); empty bands give no row.
    """
    one = df.where(F.col("country_code") == F.lit(market))
    return (
        price_band_mix(one, low, high, labels)
        .select("price_segment", "total_models", "percentage")
        .orderBy("price_segment")
    )


def price_extremes_by_model(df: DataFrame) -> DataFrame:
    """For every model, its cheapest and dearest markets in dollars, keeping ties.

    Per-model minimum and maximum come from one aggregate; a second pass over
    the distinct (model, market, price) rows keeps the markets at either end.
    The market arrays are bounded by the number of markets.
    """
    priced = df.where(F.col("current_price_usd").isNotNull()).select(
        "model_number", "country_code", "current_price_usd").distinct()
    ends = priced.groupBy("model_number").agg(
        F.count_distinct("country_code").alias("markets"),
        F.min("current_price_usd").alias("min_price_usd"),
        F.max("current_price_usd").alias("max_price_usd"))
    marked = priced.join(ends, "model_number")
    return (
        marked.groupBy("model_number", "markets", "min_price_usd", "max_price_usd")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("current_price_usd") == F.col("min_price_usd"),
                                              F.col("country_code")))).alias("cheapest_markets"),
            F.array_sort(F.collect_set(F.when(F.col("current_price_usd") == F.col("max_price_usd"),
                                              F.col("country_code")))).alias("dearest_markets"),
        )
        .select("model_number", "markets", "min_price_usd", "max_price_usd", "cheapest_markets", "dearest_markets")
    )


def price_dispersion_by_model(df: DataFrame) -> DataFrame:
    """Mean, population standard deviation and coefficient of variation of each model's price points."""
    return (
        price_points(df).groupBy("model_number")
        .agg(F.count(F.lit(1)).alias("n_points"),
             F.avg("current_price_usd").alias("mean_price_usd"),
             F.stddev_pop("current_price_usd").alias("stddev_price_usd"))
        .where(F.col("n_points") >= 2)
        .withColumn("cv", F.when(F.col("mean_price_usd") != 0,
                                 F.col("stddev_price_usd") / F.col("mean_price_usd")))
    )


def price_index_vs_base(df: DataFrame, base: str = "US") -> DataFrame:
    """Median of a market's price over the base market's on the models both sell.

    For each market and model, ``m`` is its smallest positive dollar price.  The
    base market's prices are one row per model and are joined by model; the
    median per market is exact and does not gather a market in one task
    (``operators.quantiles``).
    """
    m = min_price_per_model(df, positive=True)
    base_m = m.where(F.col("country_code") == F.lit(base)).select("model_number", F.col("m").alias("m_base"))
    ratios = (
        m.where(F.col("country_code") != F.lit(base)).join(base_m, "model_number")
        .select("country_code", (F.col("m") / F.col("m_base")).alias("_ratio"))
    )
    shared = ratios.groupBy("country_code").agg(F.count(F.lit(1)).alias("shared_models"))
    medians = exact_median(ratios, ["country_code"], "_ratio", "price_ratio_median")
    return shared.join(medians, "country_code")


def market_pair_price_gap(df: DataFrame, a: str = "GB", b: str = "FR") -> DataFrame:
    """Two markets' dollar prices compared on the models both sell; always one row."""
    m = min_price_per_model(df).where(F.col("country_code").isin(a, b))
    paired = (
        m.groupBy("model_number")
        .agg(F.max(F.when(F.col("country_code") == a, F.col("m"))).alias("ma"),
             F.max(F.when(F.col("country_code") == b, F.col("m"))).alias("mb"))
        .where(F.col("ma").isNotNull() & F.col("mb").isNotNull())
    )
    return paired.agg(
        F.count(F.lit(1)).alias("shared_models"),
        F.avg(F.col("ma") - F.col("mb")).alias("mean_gap_usd"),
        F.count_if(F.col("ma") > F.col("mb")).alias("a_dearer"),
        F.count_if(F.col("mb") > F.col("ma")).alias("b_dearer"),
        F.count_if(F.col("ma") == F.col("mb")).alias("equal_price"),
    )


def implied_fx_rates(df: DataFrame, base: str = "US") -> DataFrame:
    """A local-units-per-dollar estimate for each market without a rate.

    For each unrated market and model, ``c`` is the smallest positive current
    local price; ``u`` is the model's smallest positive dollar price in the
    base market.  The estimate is the median of ``c / u`` over shared models.
    """
    local_current = F.when(
        F.col("price_local").isNotNull(),
        F.least(F.col("price_local"), F.coalesce(F.col("sale_price_local"), F.col("price_local"))))
    c = (
        df.where(F.col("exchange_rate_to_usd").isNull())
        .select("country_code", "model_number", local_current.alias("c"))
        .where(F.col("c") > 0)
        .groupBy("country_code", "model_number").agg(F.min("c").alias("c"))
    )
    u = (
        df.where((F.col("country_code") == F.lit(base)) & (F.col("current_price_usd") > 0))
        .groupBy("model_number").agg(F.min("current_price_usd").alias("u"))
    )
    ratios = c.join(u, "model_number").select("country_code", (F.col("c") / F.col("u")).alias("_ratio"))
    shared = ratios.groupBy("country_code").agg(F.count(F.lit(1)).alias("shared_models"))
    return shared.join(exact_median(ratios, ["country_code"], "_ratio", "implied_units_per_usd"), "country_code")


def market_scale_check(df: DataFrame, high: float = 3.0) -> DataFrame:
    """Markets whose median dollar price sits far from the median of all markets.

    A ratio above ``high`` or below ``1/high`` is the mark of locale-broken price
    parsing or a wrong rate.  Both medians are exact without gathering a market
    (or all points) in one task; the overall one is read as a scalar subquery.
    """
    pts = price_points(df)
    overall = exact_median_all(pts, "current_price_usd", "_overall").scalar()
    per_market = exact_median(pts, ["country_code"], "current_price_usd", "median_price_usd")
    ratio = F.col("median_price_usd") / overall
    return per_market.select(
        "country_code", "median_price_usd", ratio.alias("ratio_to_all"),
        ((ratio > F.lit(high)) | (ratio < F.lit(1.0 / high))).alias("suspect"))


def approx_price_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of each market's price points, approximately.

    ``percentile_approx`` keeps a bounded summary per market, merged across
    tasks, so a large market never needs all its values in one place.  The
    rank error is at most ``1 / accuracy`` of the market's point count.
    """
    q = F.percentile_approx("current_price_usd", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        price_points(df).groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("n_points"), q.alias("_q"))
        .select("country_code", "n_points",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"))
    )
