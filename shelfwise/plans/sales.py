"""Reports on units sold: one row for each outlet, model and day with sales.

Every report sums per outlet or week first, with a map-side partial step, so a market
or model that holds a large share of the sales does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day
from shelfwise.functions.prices import list_and_current, parse_marked_price
from shelfwise.operators.asof import latest_before
from shelfwise.operators.quantiles import exact_median


def sell_through(sales: DataFrame) -> DataFrame:
    """How much of its stock each market has sold of every model.

    An outlet's closing stock is the one on its latest row of the model that
    reports any; outlets that never do add nothing.  ``sell_through_percent`` is
    what was sold of what was sold and is left, null without known stock or
    where returns prevail.
    """
    known = F.col("stock_units").isNotNull()
    outlets = sales.groupBy("country_code", "model_number", "outlet_id").agg(
        F.sum("units_sold").alias("_units"),
        F.max(F.when(known, F.struct("sold_on", "sale_id", "stock_units")))["stock_units"].alias("_stock"))
    total = F.col("units_sold") + F.col("closing_stock")
    return (
        outlets.groupBy("country_code", "model_number")
        .agg(F.sum("_units").alias("units_sold"), F.sum("_stock").alias("closing_stock"))
        .withColumn("sell_through_percent", F.when(total > 0, F.col("units_sold") * 100 / total))
    )


def price_elasticity_of_sales(sales: DataFrame) -> DataFrame:
    """By how many percent units sold change per market when a price changes by one percent.

    Fits log units to log price over weeks (from Monday), each model around its
    own means, so that only changes within a model count.  Weeks without net
    sales or revenue are left out.  The sums are of centred moments, which Spark
    merges without the loss of digits that sums of squares bring.
    """
    weeks = (
        sales.where("revenue_local is not null")
        .groupBy("country_code", "model_number", F.trunc("sold_on", "week").alias("_week"))
        .agg(F.sum("units_sold").alias("_units"), F.sum("revenue_local").alias("_revenue"))
        .where("_units > 0 and _revenue > 0")
        .select("country_code", "model_number", F.log(F.col("_revenue") / F.col("_units")).alias("_x"), F.log("_units").alias("_y"))
    )
    n = F.count("*")
    models = weeks.groupBy("country_code", "model_number").agg(
        n.alias("_n"), (F.covar_pop("_x", "_y") * n).alias("_xy"), (F.var_pop("_x") * n).alias("_xx"))
    return models.groupBy("country_code").agg(
        F.sum("_n").alias("observations"), F.count("*").alias("models"),
        F.when(F.sum("_xx") >= 1e-9, F.sum("_xy") / F.sum("_xx")).alias("elasticity"))


def charged_price_check(lines: DataFrame, sales: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """How often each outlet charges less or more than its market's pages showed by then.

    ``lines`` are kept lines (see ``plans.history``).  The price shown for a model
    on a day is the lowest selling price of that day's lines, read by its own
    decimal marks; a sale is held against the latest one not after it.  Sales
    without revenue, or before the model was first shown, are left out.
    """
    _, price = list_and_current(parse_marked_price(F.col("price_local")), parse_marked_price(F.col("sale_price_local")))
    shown = (lines.select("country_code", "model_number", utc_day(F.col("captured_at")).alias("_day"), price.alias("_shown"))
             .where("_shown > 0 and _day is not null").groupBy("country_code", "model_number", "_day").agg(F.min("_shown").alias("_shown")))
    sold = sales.where("units_sold > 0 and revenue_local is not null").select(
        "outlet_id", "country_code", "model_number", "sold_on", "units_sold", "revenue_local")
    checked = latest_before(sold, shown, ["country_code", "model_number"], "sold_on", "_day", ["_shown"]).where("_shown is not null")
    charged = F.col("revenue_local") / F.col("units_sold")
    return checked.groupBy("outlet_id", "country_code").agg(
        F.count("*").alias("sales_checked"), F.count_if(charged < F.col("_shown") * (1 - tolerance)).alias("sales_below"),
        F.count_if(charged > F.col("_shown") * (1 + tolerance)).alias("sales_above"), F.sum("revenue_local").alias("revenue_local"),
        F.sum(F.col("units_sold") * F.col("_shown")).alias("revenue_as_shown"))


def dollar_sales_report(lines: DataFrame, sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Units and dollar revenue by market, category and month, with every subtotal.

    Revenue is converted at the newest quote not after the day of sale;
    ``unconverted_rows`` counts sales without revenue or quote.  A model's
    category is the one on most of its kept lines in all markets.  Sales are
    summed by market, model and month before they meet the categories.
    """
    days = sales.select("country_code", "sold_on").where("sold_on is not null").distinct()
    quotes = latest_before(days, rates, ["country_code"], "sold_on", "rate_date", ["units_per_usd"])
    usd = F.col("revenue_local") / F.col("units_per_usd")
    models = (
        sales.join(quotes, ["country_code", "sold_on"], "left")
        .groupBy("country_code", "model_number", F.trunc("sold_on", "month").alias("month"))
        .agg(F.sum("units_sold").alias("_units"), F.sum(usd).alias("_usd"), F.count_if(usd.isNull()).alias("_unconverted"))
    )
    categories = (
        lines.where("category is not null").groupBy("model_number", "category").agg(F.count("*").alias("_n"))
        .groupBy("model_number").agg(F.min(F.struct(-F.col("_n"), "category"))["category"].alias("category"))
    )
    return (
        models.join(categories, "model_number", "left").withColumn("category", F.coalesce("category", F.lit("Unknown")))
        .cube("country_code", "category", "month")
        .agg(F.sum("_units").alias("units_sold"), F.round(F.sum("_usd"), 2).alias("revenue_usd"), F.sum("_unconverted").alias("unconverted_rows"))
    )


def sales_weighted_price_level(processed: DataFrame, sales: DataFrame) -> DataFrame:
    """Markets by the dollar price of what customers buy: each model's median price, weighted by units sold.

    Prices have whole cents, so medians have three decimals and their sums are exact.
    """
    exact = F.col("_price").cast("decimal(18,3)")
    prices = exact_median(processed, ["country_code", "model_number"], "current_price_usd", "_price")
    sold = sales.groupBy("country_code", "model_number").agg(F.sum("units_sold").alias("_units")).where("_units > 0")
    return (
        prices.join(sold, ["country_code", "model_number"]).groupBy("country_code")
        .agg(F.count("*").alias("models"), F.sum("_units").alias("units_sold"),
             (F.sum(exact * F.col("_units")).cast("double") / F.sum("_units")).alias("weighted_price_usd"),
             (F.sum(exact).cast("double") / F.count("*")).alias("plain_price_usd"))
        .orderBy(F.desc("weighted_price_usd"), "country_code")
    )


def demand_forecast(sales: DataFrame, weeks: int = 4, fading: float = 0.75) -> DataFrame:
    """Units that each market is expected to sell of each model in each of the next ``weeks`` weeks.

    The expectation is the mean of all earlier weeks' sales, each week weighing
    ``fading`` times as much as the one after it; weeks without sales count as
    0, and returns never make it negative.  Weeks end with the latest day sold.
    """
    last, first = (sales.agg(f("sold_on")).scalar() for f in (F.max, F.min))
    age = lambda day: F.floor(F.date_diff(last, day) / 7)
    total = (1 - F.pow(F.lit(fading), age(first) + 1)) / (1 - fading)  # of all weeks' weights
    level = sales.groupBy("country_code", "model_number").agg(
        F.sum(F.col("units_sold") * F.pow(F.lit(fading), age(F.col("sold_on")))).alias("_sold"))
    expected = F.greatest(F.coalesce(F.col("_sold") / total, F.lit(0.0)), F.lit(0.0))
    return level.select("country_code", "model_number", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_week"), expected.alias("expected_units")).select(
        "country_code", "model_number", F.date_add(last, F.col("_week") * 7 + 1).alias("week_start"), "expected_units")
