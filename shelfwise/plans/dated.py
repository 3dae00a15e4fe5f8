"""Reports that need the day: dated exchange rates and the units sold each day.

All take *kept lines* (see ``plans.history``).  ``rates`` holds one quote for
each market and day, as local currency units per US dollar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_day
from shelfwise.functions.prices import list_and_current, parse_marked_price, parse_price, to_usd
from shelfwise.operators.asof import latest_before
from shelfwise.operators.quantiles import exact_median
from shelfwise.plans.history import promotion_calendar


def dated_dollar_prices(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Every line's list and current price in dollars at the rate of the day it was captured.

    The newest quote not after that day counts.  Lines without a capture time
    or such a quote stay, with nulls.  Quotes are looked up once for each market
    and day that occur, so lines meet at most one row.
    """
    lines = lines.withColumn("_day", utc_day(F.col("captured_at")))
    days = lines.where("_day is not null").select("country_code", "_day").distinct()
    quotes = latest_before(days, rates, ["country_code"], "_day", "rate_date", ["rate_date", "units_per_usd"])
    listed, current = list_and_current(parse_price(F.col("price_local")), parse_price(F.col("sale_price_local")))
    rate = F.col("units_per_usd")
    return lines.join(quotes, ["country_code", "_day"], "left").select(
        "file_path", "line_no", "country_code", "model_number", "rate_date", "units_per_usd",
        to_usd(listed, rate).alias("price_usd"), to_usd(current, rate).alias("current_price_usd"))


def price_inflation_index(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each market's price level from delivery to delivery, on the models that both have.

    A model's price in a file is the median of its selling prices there, read by
    their own decimal marks.  Each file's index is that of the market's file
    before it times the geometric mean of the models' price changes; the first
    is 100.  ``usd_index`` follows the dollar: it also falls when the currency does,
    by the newest quote not after the day of arrival.
    """
    _, price = list_and_current(parse_marked_price(F.col("price_local")), parse_marked_price(F.col("sale_price_local")))
    file = ["country_code", "file_path", "drop_id", "received_at"]
    prices = lines.select(*file, "model_number", price.alias("_price")).where("_price > 0").groupBy(*file, "model_number").agg(F.median("_price").alias("_price"))
    in_order = Window.partitionBy("country_code").orderBy("received_at", "file_path")  # a row for each file
    files = prices.select(*file).distinct().withColumn("_no", F.row_number().over(in_order))
    by_file = Window.partitionBy("country_code", "model_number").orderBy("_no")
    change = F.when(F.lag("_no").over(by_file) == F.col("_no") - 1, F.log(F.col("_price") / F.lag("_price").over(by_file)))
    steps = (
        prices.join(files.select("country_code", "file_path", "_no"), ["country_code", "file_path"])
        .withColumn("_change", change).groupBy(*file)
        .agg(F.count("_change").alias("matched_models"), F.coalesce(F.avg("_change"), F.lit(0.0)).alias("_step"))
        .withColumn("_day", utc_day(F.col("received_at")))
    )
    quoted = latest_before(steps, rates, ["country_code"], "_day", "rate_date", ["units_per_usd"])
    local = 100 * F.exp(F.sum("_step").over(in_order))
    return quoted.select(
        "country_code", "drop_id", "received_at", "matched_models", local.alias("local_index"),
        (local * F.first("units_per_usd").over(in_order) / F.col("units_per_usd")).alias("usd_index"))


def market_currency_check(lines: DataFrame, rates: DataFrame, base: str = "US") -> DataFrame:
    """Markets whose parsed prices are off by a power of ten, as where "62,99" is read as 6299.

    A line's price in dollars is compared with the model's median price in the
    ``base`` market; ten times as much or more is too high, a tenth or less too
    low.  ``decimal_comma`` marks markets with 5 % or more of lines too high.
    """
    priced = lines.select("country_code", "model_number", parse_price(F.col("price_local")).alias("price")).where("price > 0")
    usual = exact_median(priced.where(F.col("country_code") == base), ["model_number"], "price", "_usual")
    latest = rates.groupBy("country_code").agg(F.max(F.struct("rate_date", "currency", "units_per_usd")).alias("_quote"))
    scale = F.col("price") / F.col("_quote.units_per_usd") / F.col("_usual")
    return (
        priced.where(F.col("country_code") != base).join(latest, "country_code").join(usual, "model_number")
        .groupBy("country_code", F.col("_quote.currency").alias("currency"))
        .agg(F.count(scale).alias("lines_compared"), F.count_if(scale >= 10).alias("lines_too_high"),
             F.count_if(scale <= 0.1).alias("lines_too_low"))
        .withColumn("decimal_comma", F.col("lines_too_high") * 20 >= F.col("lines_compared"))
    )


def markdown_uplift(lines: DataFrame, sales: DataFrame, days_before: int = 28) -> DataFrame:
    """Units sold per day during each market's promotions against the weeks before them.

    Promotions that last no full day, start too early for sales to cover the
    days before, or whose model has no sales in the market are left out.
    ``uplift`` is null where nothing was sold before.
    """
    first_day, last_day = (sales.agg(f("sold_on")).scalar() for f in (F.min, F.max))
    promotions = (
        promotion_calendar(lines)
        .select("country_code", "model_number", utc_day(F.col("starts_at")).alias("_start"),
                F.coalesce(utc_day(F.col("ends_at")), F.date_add(last_day, 1)).alias("_end"))
        .where((F.col("_end") > F.col("_start")) & (F.date_sub("_start", days_before) >= first_day))
        .groupBy("country_code", "model_number", "_start", "_end").agg(F.count("*").alias("_promotions"))
    )
    daily = sales.groupBy("country_code", "model_number", "sold_on").agg(F.sum("units_sold").alias("_units"))
    day = F.col("sold_on")
    during = (day >= F.col("_start")) & (day < F.col("_end"))
    before = (day >= F.date_sub("_start", days_before)) & (day < F.col("_start"))
    units = lambda period: F.coalesce(F.sum(F.when(period, F.col("_units"))), F.lit(0))
    rates = (
        promotions.join(daily, ["country_code", "model_number"])
        .groupBy("country_code", "model_number", "_start", "_end", "_promotions")
        .agg((units(before) / days_before).alias("_before"), units(during).alias("_during"))
        .withColumn("_during", F.col("_during") / F.date_diff("_end", "_start"))
    )
    mean = lambda rate: F.sum(F.col(rate) * F.col("_promotions")) / F.sum("_promotions")
    return (
        rates.groupBy("country_code")
        .agg(F.sum("_promotions").alias("promotions"), mean("_before").alias("units_per_day_before"),
             mean("_during").alias("units_per_day_during"))
        .withColumn("uplift", F.when(F.col("units_per_day_before") > 0,
                                     F.col("units_per_day_during") / F.col("units_per_day_before")))
    )
