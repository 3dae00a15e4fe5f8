"""Enrichment of the cleaned catalogue into the processed one.

One narrow stage: market codes lose the brand prefix, prices are parsed, list
and current price are chosen, the sale flag and discount are derived, and the
rate lookup (a fixed table with one row per rated market) is broadcast to
convert both prices to US dollars.  The row count never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.prices import discount_percent, list_and_current, parse_price, to_usd
from shelfwise.schema import MARKET_PREFIX, PROCESSED_COLUMNS


def normalize_market(df: DataFrame, prefix: str = MARKET_PREFIX) -> DataFrame:
    """Removes every occurrence of the brand prefix from the market (case-sensitive)."""
    return df.withColumn("country_code", F.replace(F.col("country_code"), F.lit(prefix), F.lit("")))


def parse_prices(df: DataFrame) -> DataFrame:
    """Both local prices as doubles (see ``parse_price``)."""
    return df.withColumns({
        "price_local": parse_price(F.col("price_local")),
        "sale_price_local": parse_price(F.col("sale_price_local")),
    })


def attach_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join of the rate lookup by market; markets without a rate get null and stay.

    ``rates`` has ``country_code`` and ``exchange_rate_to_usd`` (local units per
    dollar) with one row per market.  It is bounded by the number of countries,
    so it is always broadcast and the catalogue is never shuffled for it.
    """
    lookup = rates.select("country_code", F.col("exchange_rate_to_usd").cast("double"))
    return df.join(F.broadcast(lookup), "country_code", "left")


def enrich_catalogue(cleaned: DataFrame, rates: DataFrame, prefix: str = MARKET_PREFIX) -> DataFrame:
    """The processed catalogue: core columns first, the other cleaned columns after.

    The stored local prices are parsed but not swapped; list and current price
    only feed the derived columns.
    """
    parsed = parse_prices(normalize_market(cleaned, prefix))
    list_price, current = list_and_current(F.col("price_local"), F.col("sale_price_local"))
    derived = parsed.withColumns({"_list": list_price, "_current": current})
    on_sale = F.coalesce(F.col("_current") < F.col("_list"), F.lit(False))
    derived = derived.withColumns({
        "is_on_sale": on_sale,
        "discount_percent": discount_percent(F.col("_list"), F.col("_current"), on_sale),
    })
    converted = attach_rates(derived, rates).withColumns({
        "price_usd": to_usd(F.col("_list"), F.col("exchange_rate_to_usd")),
        "current_price_usd": to_usd(F.col("_current"), F.col("exchange_rate_to_usd")),
    })
    rest = [c for c in cleaned.columns if c not in PROCESSED_COLUMNS]
    return converted.select(*PROCESSED_COLUMNS, *rest)
