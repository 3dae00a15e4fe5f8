"""Reports on a small hand-made catalogue whose expected rows were worked out by hand."""

from __future__ import annotations

import pytest

from shelfwise.operators.enrichment import enrich_catalogue
from shelfwise.plans import analytics, assortment, pricing, quality

ROWS = [
    ("US", "A", "9", "100", "70"), ("US", "A", "10", "100", "70"), ("US", "A", "11", "100", None),
    ("US", "B", "9", "50", "20"), ("US", "C", "9", "120", None),
    ("GB", "A", "9", "79", None), ("GB", "B", "9", "39.5", "79"),
    ("FR", "A", "9", "138", None), ("FR", "D", "9", "ask", "46"),
    ("MX", "A", "9", "2000", "1500"), ("MX", "E", "9", "900", None),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    cleaned = spark.createDataFrame(
        [(f"name {m}", m, p, s, f"Shop_{cc}", size) for cc, m, size, p, s in ROWS],
        "product_name string, model_number string, price_local string, sale_price_local string, "
        "country_code string, size_label string")
    rates = spark.createDataFrame([("US", 1.0), ("GB", 0.79), ("FR", 0.92)],
                                  "country_code string, exchange_rate_to_usd double")
    return enrich_catalogue(cleaned, rates).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_market_price_level(catalogue):
    assert rows(pricing.market_price_level(catalogue)) == [("FR", 1, 150.0), ("US", 4, 77.5), ("GB", 2, 75.0)]


def test_price_gaps(catalogue):
    assert rows(pricing.price_gaps(catalogue, min_points=2)) == [
        ("A", 4, 150.0, 70.0, 80.0), ("B", 2, 50.0, 20.0, 30.0)]


def test_model_prices(catalogue):
    assert rows(pricing.model_prices(catalogue, "A")) == [
        ("FR", "A", 150.0), ("GB", "A", 100.0), ("US", "A", 100.0), ("US", "A", 70.0)]
    # The default model is the one with the most price points.
    assert rows(pricing.model_prices(catalogue)) == rows(pricing.model_prices(catalogue, "A"))


def test_price_segments(catalogue):
    assert rows(pricing.price_segments(catalogue, market="US")) == [
        ("1. budget", 1, 25.0), ("2. mid-range", 3, 75.0)]
    assert rows(pricing.price_segments(catalogue, market="JP")) == []


def test_assortment_reports(catalogue):
    assert rows(assortment.assortment_size(catalogue)) == [("US", 3), ("FR", 2), ("GB", 2), ("MX", 2)]
    assert rows(assortment.market_exclusives(catalogue)) == [("FR", 1), ("MX", 1), ("US", 1)]
    assert rows(assortment.assortment_overlap(catalogue)) == [(2, 2, 1)]
    assert assortment.assortment_overlap(catalogue).columns == ["gb_total_models", "fr_total_models",
                                                                "shared_models"]
    assert rows(assortment.assortment_overlap(catalogue, "JP", "KR")) == [(0, 0, 0)]
    assert rows(assortment.market_row_counts(catalogue)) == [("FR", 2), ("GB", 2), ("MX", 2), ("US", 5)]
    assert rows(assortment.overlap_share(catalogue)) == [(50.0, 50.0, 33.33)]
    assert rows(assortment.overlap_share(catalogue, "JP", "KR")) == [(None, None, None)]


def test_pair_overlap_agrees_with_two_market_overlap(catalogue):
    pairs = {(r[0], r[1]): r[2:] for r in rows(assortment.market_pair_overlap(catalogue))}
    assert len(pairs) == 6
    assert pairs[("FR", "GB")] == (2, 2, 1, 1 / 3)
    assert pairs[("GB", "US")] == (2, 3, 2, 2 / 3)
    assert pairs[("FR", "MX")] == (2, 2, 1, 1 / 3)


def test_model_reach_and_exclusives(catalogue):
    reach = dict((r[0], (r[1], r[2])) for r in rows(assortment.model_reach(catalogue)))
    assert reach == {"A": (4, "US"), "B": (2, "US"), "C": (1, "US"), "D": (1, "FR"), "E": (1, "MX")}
    assert sorted(rows(assortment.exclusive_models_list(catalogue))) == [
        ("C", "US", 1, 1), ("D", "FR", 1, 1), ("E", "MX", 1, 1)]


def test_similarity_groups(catalogue):
    groups = dict((r[0], (r[1], r[2])) for r in rows(analytics.market_similarity_groups(catalogue, 0.6)))
    assert groups == {"GB": ("GB", 2), "US": ("GB", 2), "FR": ("FR", 1), "MX": ("MX", 1)}


def test_unrated_markets(catalogue):
    assert rows(assortment.unrated_markets(catalogue)) == [("MX", 2, 2)]


def test_preview_order(catalogue):
    out = rows(assortment.processed_preview(catalogue, 3))
    assert [r[0] for r in out] == ["FR", "FR", "GB"]
    assert out[0][:2] == ("FR", "A")


def test_rate_lookup_is_broadcast(catalogue):
    plan = catalogue._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_catalogue_profile(catalogue):
    from shelfwise.schema import PROCESSED_COLUMNS
    prof = {r[0]: tuple(r[1:]) for r in assortment.catalogue_profile(catalogue, list(PROCESSED_COLUMNS)).collect()}
    assert list(prof) == list(PROCESSED_COLUMNS)
    assert prof["model_number"] == (11, 0, 5)
    assert prof["price_local"] == (11, 1, 8)
    assert prof["sale_price_local"] == (11, 5, 5)
    assert prof["exchange_rate_to_usd"] == (11, 2, 3)
    assert prof["price_usd"] == (11, 3, 4)
    assert prof["is_on_sale"] == (11, 0, 2)


def test_rollup_lines_are_matched_by_digest(spark):
    files = spark.createDataFrame([("d1/Shop_FR.csv", "Shop_FR.csv", 1), ("d1/Global.csv", "Global.csv", 1), ("d2/Global.csv", "Global.csv", 2)],
                                  "file_path string, file_name string, drop_id long")
    # Made-up lines: the first two fields of the last one read the same as another's when joined.
    lines = spark.createDataFrame(
        [("d1/Shop_FR.csv", "ab", "c", None), ("d1/Shop_FR.csv", "x", None, "y"), ("d1/Global.csv", "ab", "c", None), ("d1/Global.csv", "ab", "c", None),
         ("d1/Global.csv", "x", None, "y"), ("d1/Global.csv", "x", "y", None), ("d1/Global.csv", "a", "bc", None)],
        "file_path string, product_name string, model_number string, description string")
    check = quality.rollup_overlap_check(files, lines, ("product_name", "model_number", "description"))
    assert sorted(rows(check)) == [("d1/Global.csv", 5, 3, 2), ("d2/Global.csv", 0, 0, 0)]
    dealt = [line for line in check._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("description" in line for line in dealt)
