"""Reports on dated rates, unit sales, price texts and model codes; all rows are invented and worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from shelfwise.plans import assortment, dated, quality

RATES = [("US", date(2026, 1, 1), "USD", 1.0), ("FR", date(2026, 1, 1), "EUR", 0.5), ("FR", date(2026, 1, 4), "EUR", 0.8)]


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(RATES, "country_code string, rate_date date, currency string, units_per_usd double")


def _lines(spark, rows):
    """Kept lines of (market, model, price, sale price, capture time), each with its own number."""
    return spark.createDataFrame(
        [("f", i, *row) for i, row in enumerate(rows)],
        "file_path string, line_no int, country_code string, model_number string, price_local string, "
        "sale_price_local string, captured_at timestamp")


def _at(month, day, hour=12):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def test_dated_dollar_prices(spark, rates):
    lines = _lines(spark, [
        ("FR", "A", "10", None, _at(1, 3, 23)), ("FR", "A", "10", "8", _at(1, 4, 0)), ("FR", "A", "ask", None, _at(1, 9)),
        ("FR", "A", "10", None, None), ("US", "A", "10", None, datetime(2025, 12, 31, 23, tzinfo=timezone.utc)),
        ("MX", "A", "10", None, _at(1, 9))])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = dated.dated_dollar_prices(lines, rates).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r)[4:] for r in got] == [
        (date(2026, 1, 1), 0.5, 20.0, 20.0), (date(2026, 1, 4), 0.8, 12.5, 10.0), (date(2026, 1, 4), 0.8, None, None),
        (None,) * 4, (None,) * 4, (None,) * 4]


def test_market_currency_check(spark, rates):
    lines = _lines(spark, [(cc, m, p, None, None) for cc, m, p in [
        ("US", "A", "90"), ("US", "A", "110"), ("US", "B", "0"), ("FR", "A", "79,99"), ("FR", "A", "80"),
        ("FR", "A", "8"), ("FR", "B", "80"), ("MX", "A", "2000")]])
    assert [tuple(r) for r in dated.market_currency_check(lines, rates).collect()] == [("FR", "EUR", 3, 1, 1, True)]


def test_markdown_uplift(spark):
    deliveries = [("A", 2, 1, "70"), ("A", 2, 11, None), ("B", 2, 1, "70"), ("C", 1, 5, "70"), ("D", 2, 1, "70")]
    lines = spark.createDataFrame(
        [("US", m, "100", sale, f"{month}-{day}", 1, _at(month, day)) for m, month, day, sale in deliveries],
        "country_code string, model_number string, price_local string, sale_price_local string, file_path string, "
        "drop_id bigint, received_at timestamp")
    sales = spark.createDataFrame(
        [("US", m, date(2026, month, day), n) for m, month, day, n in [
            ("A", 1, 4, 28), ("A", 1, 3, 99), ("A", 2, 1, 20), ("A", 2, 10, 10), ("A", 2, 11, 99),
            ("B", 2, 20, 40), ("C", 1, 5, 9)]],
        "country_code string, model_number string, sold_on date, units_sold bigint")
    # A: 1 a day before, 3 during; B: none before, 40 in 20 days; C starts too early, D has no sales.
    assert [tuple(r) for r in dated.markdown_uplift(lines, sales).collect()] == [("US", 2, 0.5, 2.5, 5.0)]


def test_locale_price_repair(spark):
    texts = ["Rs. 9,695", "2.929.000₫", "1 299,00 €", "62,99", "1'299.5", "$100.00", "5 to 7", "ask", "1.299,00"]
    lines = _lines(spark, [("XX", "A", text, None, None) for text in texts + ["62,99"]])
    got = {r.raw_price_text: (r.old_price, r.new_price, r.lines) for r in quality.locale_price_repair(lines).collect()}
    assert got == {"Rs. 9,695": (0.9695, 9695.0, 1), "2.929.000₫": (None, 2929000.0, 1), "1 299,00 €": (129900.0, 1299.0, 1),
                   "62,99": (6299.0, 62.99, 2), "5 to 7": (57.0, None, 1), "1.299,00": (1.299, 1299.0, 1)}


def test_model_code_variants(spark):
    lines = _lines(spark, [(cc, m, "1", None, None) for cc, m in [
        ("US", "ab-1"), ("FR", "AB-1 "), ("GB", "AB-1 "), ("US", "x"), ("US", "X"), ("US", "only"), ("FR", "only")]])
    got = {tuple(map(str, r)) for r in assortment.model_code_variants(lines).collect()}
    assert got == {("AB-1", "['AB-1 ', 'ab-1']", "3", "1"), ("X", "['X', 'x']", "1", "0")}
