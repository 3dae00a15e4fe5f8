"""Two-way fixed-effects least squares: ``y = a[market] + b[model]``.

Eliminating the model effects leaves the normal equations of the market
effects, one row per market:

    N_i a_i - sum_k (sum_j c_ij c_kj / n_j) a_k = S_i - sum_j c_ij Y_j / n_j

where ``c_ij`` counts market i's observations of model j, ``n_j`` and ``Y_j``
are the model's observation count and sum of ``y``, ``N_i`` and ``S_i`` the
market's.  The matrix is markets by markets, so it is small however many
models and observations there are.  It is built with two aggregations (per
model, then per market, each with a map-side partial step and one sum per
market column) and only the finished matrix reaches the Spark driver, where the
connected part of the base market is solved with ``a[base] = 0``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.market_sets import market_codes, market_index


def market_effects(obs: DataFrame, base: str) -> DataFrame:
    """``(country_code, n_obs, effect)`` for markets connected to ``base`` through shared models.

    ``obs`` holds ``country_code``, ``model_number`` and ``y``.  Markets
    connected to the base through a chain of shared models get the least
    squares effect relative to the base; other markets are left out.
    """
    spark = obs.sparkSession
    # The observations are read twice (market codes, then the matrix).
    obs = obs.persist()
    codes = market_codes(obs)
    if base not in codes:
        obs.unpersist()
        return spark.createDataFrame([], "country_code string, n_obs long, effect double")
    m = len(codes)
    idx = market_index(codes)
    cell = obs.groupBy("country_code", "model_number").agg(
        F.count(F.lit(1)).cast("double").alias("c"), F.sum("y").alias("s"))
    per_model = cell.groupBy("model_number").agg(
        F.sum("c").alias("n"), F.sum("s").alias("Y"),
        *[F.sum(F.when(idx == k, F.col("c")).otherwise(F.lit(0.0))).alias(f"_c{k}") for k in range(m)])
    rows = (
        cell.join(per_model, "model_number")
        .groupBy("country_code")
        .agg(F.sum("c").alias("N"),
             F.sum(F.col("s") - F.col("c") * F.col("Y") / F.col("n")).alias("r"),
             *[F.sum(F.col("c") * F.col(f"_c{k}") / F.col("n")).alias(f"_g{k}") for k in range(m)])
        .collect()
    )
    obs.unpersist()
    pos = {code: i for i, code in enumerate(codes)}
    lap = np.zeros((m, m))
    rhs = np.zeros(m)
    n_obs = np.zeros(m)
    for row in rows:
        i = pos[row["country_code"]]
        lap[i, :] = -np.array([row[f"_g{k}"] for k in range(m)])
        lap[i, i] += row["N"]
        rhs[i] = row["r"]
        n_obs[i] = row["N"]
    reach = _component(lap, pos[base])
    free = [i for i in reach if i != pos[base]]
    effects = np.zeros(m)
    if free:
        sol, *_ = np.linalg.lstsq(lap[np.ix_(free, free)], rhs[free], rcond=None)
        effects[free] = sol
    out = [(codes[i], int(n_obs[i]), float(effects[i])) for i in sorted(reach)]
    schema = T.StructType([T.StructField("country_code", T.StringType()), T.StructField("n_obs", T.LongType()),
                           T.StructField("effect", T.DoubleType())])
    return spark.createDataFrame(out, schema)


def _component(lap: np.ndarray, start: int) -> list[int]:
    """Markets linked to ``start`` through non-zero off-diagonal entries."""
    seen = {start}
    frontier = [start]
    while frontier:
        i = frontier.pop()
        for k in np.nonzero(np.abs(lap[i]) > 0)[0]:
            if k not in seen:
                seen.add(int(k))
                frontier.append(int(k))
    return sorted(seen)
