"""Analytic jobs checked against brute-force computations and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.catalogue import kept_lines_from_tables, processed_from_tables
from shelfwise.operators.fixed_effects import market_effects
from shelfwise.operators.graph import connected_components
from shelfwise.operators.grains import price_points
from shelfwise.plans import analytics, assortment, pricing, quality


def test_market_effects_match_dense_least_squares(spark):
    rng = random.Random(5)
    markets = ["US", "AA", "BB", "CC", "DD"]
    obs = []
    for j in range(40):
        for m in rng.sample(markets, rng.randint(1, 4)):
            for _ in range(rng.randint(1, 2)):
                obs.append((m, f"M{j}", rng.gauss(0, 1)))
    obs.append(("ZZ", "Z1", 1.0))  # a market that shares no model with the others
    got = {r[0]: (r[1], r[2]) for r in market_effects(
        spark.createDataFrame(obs, "country_code string, model_number string, y double"), "US").collect()}
    assert "ZZ" not in got and got["US"][1] == 0.0
    connected = [o for o in obs if o[0] != "ZZ"]
    mk = [m for m in markets if m != "US"]
    models = sorted({o[1] for o in connected})
    x = np.zeros((len(connected), len(mk) + len(models)))
    for r, (m, j, _) in enumerate(connected):
        if m != "US":
            x[r, mk.index(m)] = 1
        x[r, len(mk) + models.index(j)] = 1
    sol, *_ = np.linalg.lstsq(x, np.array([o[2] for o in connected]), rcond=None)
    for m in mk:
        assert got[m][1] == pytest.approx(sol[mk.index(m)], abs=1e-9)
        assert got[m][0] == sum(1 for o in connected if o[0] == m)


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    ids = [f"v{i:02d}" for i in range(30)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(18)]
    parent = {v: v for v in ids}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for v in ids:
        want[v] = min(u for u in ids if find(u) == find(v))
    got = connected_components(spark.createDataFrame([(v,) for v in ids], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r[0]: r[1] for r in got.collect()} == want


def test_category_model_held_out_accuracy(spark, data_dir):
    processed = processed_from_tables(spark, os.path.join(data_dir, "sf0.01"), distinct_rows=False)
    pairs = analytics.labelled_names(processed)
    train, test = pairs.randomSplit([0.8, 0.2], seed=17)
    model = analytics.train_category_model(train)
    scored = analytics.predict_category(model, test).collect()
    hits = sum(1 for r in scored if r["predicted_category"] == r["category"])
    assert len(scored) > 50 and hits / len(scored) >= 0.9


def test_category_prediction_ignores_case_blanks_and_unicode_form(spark, data_dir):
    processed = processed_from_tables(spark, os.path.join(data_dir, "sf0.01"), distinct_rows=False)
    model = analytics.train_category_model(analytics.labelled_names(processed))
    base = "Garmi Tempo 6 Women's Hoodìe"
    variants = [base, base.upper(), f"  {base}  ", base.replace(" ", "   "),
                unicodedata.normalize("NFD", base), unicodedata.normalize("NFC", base)]
    rows = spark.createDataFrame([(v,) for v in variants], "product_name string")
    preds = {r["predicted_category"] for r in analytics.predict_category(model, rows).collect()}
    assert len(preds) == 1


def test_fold_text():
    assert analytics.fold_text("  Hoodìẹ  ÀB ") == "hoodie ab"
    assert analytics.fold_text(None) is None


def test_approx_assortment_size_within_bound(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    exact = {r[0]: r[1] for r in jobs.assortment_size(spark, tables).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_assortment_size(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert math.floor(n * 0.95) <= approx[m] <= math.ceil(n * 1.05)


def test_approx_price_quantiles_rank_bound(spark, data_dir):
    df = processed_from_tables(spark, os.path.join(data_dir, "sf0.1"), distinct_rows=False)
    values = {}
    for r in price_points(df).collect():
        values.setdefault(r[0], []).append(r[2])
    for r in pricing.approx_price_quantiles(df).collect():
        vals = sorted(values[r["country_code"]])
        n = len(vals)
        assert r["n_points"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(k - target) <= slack for k in ranks)


def test_approx_distinct_pages_within_two_percent(spark, data_dir):
    listings = spark.read.parquet(os.path.join(data_dir, "sf0.1", "listings.parquet"))
    exact = listings.select("product_id").where("product_id IS NOT NULL").distinct().count()
    row = quality.approx_distinct_pages(listings).first()
    assert row["lines"] == listings.count()
    assert abs(row["approx_pages"] - exact) <= 0.02 * exact


def test_sample_is_reproducible_and_within_bounds(spark, data_dir):
    lines = kept_lines_from_tables(spark, os.path.join(data_dir, "sf0.1"))
    a = quality.sampled_lines(lines, 0.01, 7)
    b = quality.sampled_lines(lines.repartition(13), 0.01, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("file_path", "line_no").distinct().count() == a.count()
    counts = {r[0]: r[1] for r in lines.groupBy("country_code").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("country_code").count().collect()}
    for m, n in counts.items():
        mean = n * 0.01
        assert abs(got.get(m, 0) - mean) <= 4 * math.sqrt(mean * 0.99) + 1


def test_similarity_groups_use_pair_overlap(spark, data_dir):
    df = processed_from_tables(spark, os.path.join(data_dir, "sf0.01"), distinct_rows=False)
    pairs = assortment.market_pair_overlap(df)
    linked = pairs.where(F.col("jaccard") >= 0.2).count()
    groups = analytics.market_similarity_groups(df, 0.2).collect()
    assert len(groups) == df.select("country_code").distinct().count()
    if linked == 0:
        assert all(g["group_size"] == 1 for g in groups)
