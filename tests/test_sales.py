"""Sales reports, as-of joins, barcodes and range summaries; all rows are invented and worked out by hand."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shelfwise.operators.asof import latest_before
from shelfwise.plans import dated, model_codes, range_sketches, sales

SALES = "sale_id bigint, outlet_id bigint, sold_on date, country_code string, model_number string, units_sold bigint, revenue_local double, stock_units bigint"


def test_sell_through(spark):
    day = lambda n: date(2026, 1, n)
    rows = [(1, 1, day(5), "US", "A", 3, None, 9), (2, 1, day(6), "US", "A", 1, None, 6), (3, 1, day(6), "US", "A", 1, None, 5), (4, 1, day(7), "US", "A", 1, None, None),
            (5, 2, day(1), "US", "A", 4, None, None),  # never reports stock
            (6, 3, day(1), "FR", "A", 2, None, None), (7, 4, day(1), "FR", "B", -2, None, 1), (8, 4, day(1), "FR", "b", 1, None, 3)]
    got = sorted(map(tuple, sales.sell_through(spark.createDataFrame(rows, SALES)).collect()))
    assert got == [("FR", "A", 2, None, None), ("FR", "B", -2, 1, None), ("FR", "b", 1, 3, 25.0), ("US", "A", 10, 5, pytest.approx(1000 / 15))]


def test_elasticity_equals_a_dense_fit(spark):
    rng = np.random.default_rng(4)
    rows, weeks = [], []
    for model in range(6):
        for week in range(8):
            price, units = float(rng.uniform(50, 60)), int(rng.integers(1, 40))
            rows.append((len(rows), 1, date(2026, 1, 5) + timedelta(days=7 * week), "US", f"M{model}", units + 1, price * units, None))
            rows.append((len(rows), 2, date(2026, 1, 11) + timedelta(days=7 * week), "US", f"M{model}", -1, 0.0, None))  # the same week
            weeks.append((model, math.log(price), math.log(units)))
    rows += [(900, 1, date(2026, 1, 5), "FR", "A", 1, 5.0, None), (901, 1, date(2026, 1, 5), "DE", "A", -1, 5.0, None), (902, 1, date(2026, 1, 5), "IT", "A", 1, None, None)]
    got = {r[0]: tuple(r)[1:] for r in sales.price_elasticity_of_sales(spark.createDataFrame(rows, SALES)).collect()}
    columns = np.array([[x, *(model == m for m in range(6))] for model, x, _ in weeks], float)
    slope = np.linalg.lstsq(columns, np.array([y for *_, y in weeks]), rcond=None)[0][0]
    assert got == {"US": (48, 6, pytest.approx(slope, rel=1e-9)), "FR": (1, 1, None)}


def test_charged_prices(spark):
    shown = [("US", "A", "$100.00", None, 3), ("US", "A", "$90.00", "80", 3), ("US", "A", "$50.00", None, 8), ("FR", "A", "62,99 €", None, 3), ("US", "A", "ask", None, 9)]
    lines = spark.createDataFrame([(c, m, p, s, datetime(2026, 1, d, 12)) for c, m, p, s, d in shown],
                                  "country_code string, model_number string, price_local string, sale_price_local string, captured_at timestamp")
    sold = [(1, 2, "US", 2, 160.0), (1, 3, "US", 2, 163.0), (1, 7, "US", 1, 70.0), (1, 9, "US", 1, 80.0), (1, 9, "US", -1, 50.0), (1, 9, "US", 1, None), (2, 5, "FR", 1, 62.99), (3, 1, "US", 1, 1.0)]
    sold = spark.createDataFrame([(i, o, date(2026, 1, d), c, "A", n, r, None) for i, (o, d, c, n, r) in enumerate(sold)], SALES)
    got = sorted(map(tuple, sales.charged_price_check(lines, sold).collect()))
    assert got == [(1, "US", 3, 1, 1, 313.0, 290.0), (2, "FR", 1, 0, 0, 62.99, 62.99)]


def test_dollar_sales_with_subtotals(spark):
    sold = [("US", "A", 3, 2, 10.0), ("US", "B", 33, 1, None), ("FR", "A", 3, 5, 8.0), ("FR", "C", 1, 1, 8.0)]
    sold = spark.createDataFrame([(i, 1, date(2026, 1, 1) + timedelta(days=d - 1), c, m, n, r, None) for i, (c, m, d, n, r) in enumerate(sold)], SALES)
    lines = spark.createDataFrame([("A", "Shoes"), ("A", "Hats"), ("B", "Hats"), ("B", None), ("B", None), ("D", "Hats")], "model_number string, category string")
    rates = spark.createDataFrame([("US", date(2025, 1, 1), 1.0), ("FR", date(2026, 1, 2), 0.8), ("FR", date(2026, 1, 4), 9.0)], "country_code string, rate_date date, units_per_usd double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales.dollar_sales_report(lines, sold, rates).collect()}
    january = date(2026, 1, 1)
    assert got[None, None, None] == (9, 20.0, 2) and got["FR", None, None] == (6, 10.0, 1) and got[None, "Hats", january] == (7, 20.0, 0)
    assert got["US", "Hats", date(2026, 2, 1)] == (1, None, 1) and got["FR", "Unknown", january] == (1, None, 1)


def test_forecast_from_fading_weeks(spark):
    rows = [("US", "A", 1, 8), ("US", "A", 14, 4), ("US", "B", 8, -5), ("FR", "A", 3, 6)]
    sold = spark.createDataFrame([(i, 1, date(2026, 1, d), c, m, n, None, None) for i, (c, m, d, n) in enumerate(rows)], SALES)
    got = {(r.country_code, r.model_number, r.week_start.day): r.expected_units for r in sales.demand_forecast(sold, fading=0.5).collect()}
    want = {("US", "A"): (4 + 8 * 0.5) / 1.5, ("US", "B"): 0.0, ("FR", "A"): 6 * 0.5 / 1.5}
    assert got == {(*key, day): pytest.approx(units) for key, units in want.items() for day in (15, 22, 29, 5)}
    assert sales.demand_forecast(sold.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_four_weeks(spark, data_dir):
    sold = spark.read.parquet(f"{data_dir}/sf0.01/unit_sales.parquet").toPandas()
    cut = sold.sold_on.max() - timedelta(days=27)
    before = sold[sold.sold_on < cut]
    keys = ["country_code", "model_number"]
    forecast = sales.demand_forecast(spark.read.parquet(f"{data_dir}/sf0.01/unit_sales.parquet").where(f"sold_on < '{cut}'")).toPandas().groupby(keys).expected_units.sum()
    total = lambda rows: rows.groupby(keys).units_sold.sum().reindex(forecast.index, fill_value=0)
    really, repeated = total(sold[sold.sold_on >= cut]), total(before[before.sold_on >= cut - timedelta(days=28)])
    assert (forecast - really).abs().sum() <= 0.98 * (repeated - really).abs().sum()


def test_latest_earlier_row_also_across_slices(spark):
    rng = random.Random(8)
    right = [(rng.choice("aab"), rng.randint(0, 300), rng.random()) for _ in range(400)] + [("c", None, 1.0), (None, 5, 1.0)]
    left = [(i, rng.choice("aaabcd"), rng.randint(0, 310)) for i in range(3000)] + [(-1, "a", None), (-2, None, 9), (-3, "a", 300)] * 2
    got = latest_before(spark.createDataFrame(left, "i int, k string, t int"), spark.createDataFrame(right, "k string, s int, v double"), ["k"], "t", "s", ["v"])
    want = []
    for i, k, t in left:
        earlier = [(s, v) for own, s, v in right if own == k and None not in (k, s, t) and s <= t]
        want.append((i, k, t, max(earlier)[1] if earlier else None))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_price_index_over_four_deliveries(spark):
    prices = {1: {"A": ["10,00", "30"], "B": ["$5"]}, 2: {"A": ["40.00"], "C": ["7"]}, 3: {"C": ["7"], "B": ["9"]}, 4: {"B": ["36"], "C": ["7", "ask", "0"]}}
    lines = [("US", m, p, None, f"f{n}", n, datetime(2026, 1, n, 23)) for n, models in prices.items() for m, texts in models.items() for p in texts]
    lines += [("US", "A", "ask", None, "f5", 5, datetime(2026, 1, 5)), ("MX", "A", "100", "50", "m", 1, datetime(2026, 1, 1))]
    lines = spark.createDataFrame(lines, "country_code string, model_number string, price_local string, sale_price_local string, file_path string, drop_id bigint, received_at timestamp")
    rates = spark.createDataFrame([("US", date(2025, 12, 30), 1.0), ("US", date(2026, 1, 3), 2.0)], "country_code string, rate_date date, units_per_usd double")
    got = [(r.country_code, r.drop_id, r.matched_models, round(r.local_index, 9), r.usd_index and round(r.usd_index, 9))
           for r in dated.price_inflation_index(lines, rates).orderBy("country_code", "drop_id").collect()]
    # A: 20 to 40 in the second; only C meets in the third, unchanged; B 9 to 36 and C unchanged in the fourth.
    assert got == [("MX", 1, 0, 100.0, None), ("US", 1, 0, 100.0, 100.0), ("US", 2, 1, 200.0, 200.0), ("US", 3, 1, 200.0, 100.0), ("US", 4, 2, 400.0, 200.0)]


def test_model_numbers_by_barcode(spark):
    files = [("k", "Shop_US.csv", ["product_name", "model_number", "price_local"], False, "kept", None), ("m", "Shop_FR.csv", ["price_local", "product_name"], False, "rejected", "missing_column"),
             ("n", "Shop_DE.csv", ["product_name"], False, "rejected", "missing_column"), ("x", "Shop_IT.csv", ["price_local", "product_name"], True, "rejected", "missing_column"),
             ("g", "Global.csv", ["price_local", "product_name"], False, "skipped", None)]
    files = spark.createDataFrame([(*f, 1, None) for f in files], "file_path string, file_name string, header array<string>, has_extra_field boolean, status string, reason string, drop_id bigint, received_at timestamp")
    lines = spark.createDataFrame([("k", 1, "N/A", "1"), ("k", 2, None, "2"), ("k", 3, "A", "1"), ("k", 4, None, "NULL"), ("m", 1, None, "1"), ("m", 2, None, "3"),
                                   ("n", 1, None, "1"), ("x", 1, None, "1"), ("g", 1, None, "1")], "file_path string, line_no int, model_number string, gtin string")
    known = spark.createDataFrame([("1", "B"), ("1", "B"), ("1", "A"), ("2", "b"), ("2", "a"), ("2", "B"), (None, "Z")], "gtin string, model_number string")
    got = sorted(map(tuple, model_codes.recover_model_numbers(lines, files, known).collect()))
    assert got == [("k", 1, "US", "1", "B"), ("k", 2, "US", "2", "B"), ("k", 4, "US", None, None), ("m", 1, "FR", "1", "B"), ("m", 2, "FR", "3", None)]


def test_ranges_from_summaries(spark, tmp_path):
    """Deliveries are stored one by one, one of them twice; spans are answered without the lines."""
    sizes = {(1, "US"): range(0, 40_000), (2, "US"): range(30_000, 60_000), (2, "FR"): range(20_000, 50_000), (3, "FR"): range(50_000, 50_100), (3, "GB"): range(70_000, 70_010)}
    path = str(tmp_path / "summaries")
    for drop in 1, 2, 3, 2:
        rows = [(drop, market, datetime(2026, drop, 1), f"M{i}") for (own, market), models in sizes.items() if own == drop for i in models]
        range_sketches.store_range_sketches(spark.createDataFrame(rows, "drop_id bigint, country_code string, received_at timestamp, model_number string"), path)
    for since, until in ((None, None), (datetime(2026, 2, 1), datetime(2026, 2, 1)), (datetime(2026, 3, 1), None)):
        low, high = (since.month if since else 1), (until.month if until else 3)
        models = {m: {i for (drop, own), r in sizes.items() if own == m and low <= drop <= high for i in r} for m in ("FR", "GB", "US")}
        got = {(r[0], r[1]): tuple(r)[2:] for r in range_sketches.range_overlap_estimates(spark, path, since, until).collect()}
        assert set(got) == {(a, b) for a in models for b in models if a < b and models[a] and models[b]}
        for (a, b), (n_a, n_b, shared) in got.items():
            a, b = models[a], models[b]
            assert abs(n_a - len(a)) <= 0.05 * len(a) and abs(n_b - len(b)) <= 0.05 * len(b) and abs(shared - len(a & b)) <= 0.05 * len(a | b)
