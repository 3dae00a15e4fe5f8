"""Exact medians per group against Python's statistics.median."""

from __future__ import annotations

import random
import statistics

from shelfwise.operators.quantiles import exact_median, exact_median_all


def test_exact_median_matches_python(spark):
    rng = random.Random(9)
    rows = []
    # A hot group with many rows and heavy ties, small groups with odd and even counts, and nulls.
    rows += [("hot", float(rng.choice([1, 2, 2, 3, 5, 8]))) for _ in range(5000)]
    rows += [("odd", float(v)) for v in (5, 1, 3)]
    rows += [("even", float(v)) for v in (4, 1, 3, 10)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", 2.0), ("nulls", 4.0)]
    rows += [(f"g{i}", rng.random()) for i in range(200) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r[0]: r[1] for r in exact_median(df, ["k"], "v").collect()}
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        assert abs(got[k] - statistics.median(vals)) < 1e-12, k
    overall = exact_median_all(df, "v").first()[0]
    assert abs(overall - statistics.median([v for _, v in rows if v is not None])) < 1e-12
