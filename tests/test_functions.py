"""Column helpers: price parsing, price derivation, flags, bands and exact rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shelfwise.functions.prices import parse_price, rint_places
from shelfwise.functions.text import is_truthy, null_if_missing
from shelfwise.operators.enrichment import enrich_catalogue
from shelfwise.plans.pricing import price_band

PARSE_CASES = [
    ("$1,299.50", 1299.5), ("2,929,000₫", 2929000.0), ("129,99", 12999.0), ("1.299,00", 1.299),
    ("2.929.000", None), ("Rs. 499", 0.499), ("-5", 5.0), ("50-70", 5070.0), ("15000000", 15000000.0),
    ("ask", None), ("", None), (".", None), ("007", 7.0), ("R$ 476,00", 47600.0), ("٣٤", None),
]


def test_parse_price(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
    got = [r[0] for r in df.select(parse_price(F.col("t"))).collect()]
    assert got == [v for _, v in PARSE_CASES]


FEATURE_CASES = [
    # market, price, sale, is_on_sale, discount, price_usd, current_price_usd
    ("US", "100", None, False, 0.0, 100.0, 100.0),
    ("US", "100", "70", True, 30.0, 100.0, 70.0),
    ("US", "70", "100", True, 30.0, 100.0, 70.0),
    ("US", "100", "100", False, 0.0, 100.0, 100.0),
    ("US", "100", "0", True, 100.0, 100.0, 0.0),
    ("US", "0", "0", False, 0.0, 0.0, 0.0),
    ("US", "100", "99.99", True, 0.0, 100.0, 99.99),
    ("US", "ask", "70", False, 0.0, None, None),
    ("MX", "2000", "1500", True, 25.0, None, None),
    ("VN", "2929000", None, False, 0.0, 115.31, 115.31),
    ("US", "80", "75", True, 6.2, 80.0, 75.0),
    ("US", "1.015", None, False, 0.0, 1.01, 1.01),
]


def test_enrichment_cases(spark):
    rows = [(f"item {i}", f"M{i}", p, s, f"Shop_{m}") for i, (m, p, s, *_rest) in enumerate(FEATURE_CASES)]
    cleaned = spark.createDataFrame(rows, "product_name string, model_number string, price_local string, "
                                          "sale_price_local string, country_code string")
    cleaned = cleaned.withColumn("size_label", F.lit("9"))
    rates = spark.createDataFrame([("US", 1.0), ("VN", 25400.0)], "country_code string, exchange_rate_to_usd double")
    out = enrich_catalogue(cleaned, rates).orderBy(F.expr("int(substring(model_number, 2))")).collect()
    assert len(out) == len(FEATURE_CASES)
    for row, (m, _p, _s, on, disc, usd, cur) in zip(out, FEATURE_CASES):
        assert row["country_code"] == m
        assert (row["is_on_sale"], row["discount_percent"], row["price_usd"], row["current_price_usd"]) == \
            (on, disc, usd, cur), row


def test_enrichment_keeps_local_prices_unswapped(spark):
    cleaned = spark.createDataFrame([("a", "M", "70", "100", "Shop_US", "9")],
                                    "product_name string, model_number string, price_local string, "
                                    "sale_price_local string, country_code string, size_label string")
    rates = spark.createDataFrame([("US", 1.0)], "country_code string, exchange_rate_to_usd double")
    row = enrich_catalogue(cleaned, rates).first()
    assert (row["price_local"], row["sale_price_local"]) == (70.0, 100.0)


def test_truthy_flag(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("1",), ("t",), ("yes",), ("1.0",), ("0",), (None,)], "v string")
    assert [r[0] for r in df.select(is_truthy(F.col("v"))).collect()] == [True, True, True, False, False, False, False,
                                                                          False]
    b = spark.createDataFrame([(True,), (False,)], "v boolean")
    assert [r[0] for r in b.select(is_truthy(F.col("v"))).collect()] == [True, False]


def test_missing_tokens(spark):
    df = spark.createDataFrame([("N/A",), ("NA",), ("nan",), ("",), (" N/A",), ("None",), ("x",)], "v string")
    assert [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()] == [None, None, None, None, " N/A", None,
                                                                                "x"]


def test_price_bands(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (120.0,), (120.01,)], "p double")
    assert [r[0] for r in df.select(price_band(F.col("p"))).collect()] == [
        "1. budget", "2. mid-range", "2. mid-range", "3. premium"]


def test_rint_is_not_round_or_bround(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,)], "x double")
    got = [r[0] for r in df.select(rint_places(F.col("x"), 2)).collect()]
    import numpy as np
    assert got == [float(np.round(v, 2)) for v in (1.015, 2.675, 0.125)]


@pytest.mark.parametrize("text,expected", [("$1,299.50", 1299.5), ("2.929.000", None)])
def test_parse_price_single(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_price(F.col("t"))).first()[0] == expected
