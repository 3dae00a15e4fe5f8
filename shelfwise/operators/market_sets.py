"""Market-by-market counts over models without emitting market pairs per model.

The number of models two markets share is a sum over models of a product of
two indicators.  Joining the (market, model) table to itself on the model
would emit every pair of markets of every model, which grows with the square
of a model's reach.  Instead, each model's set of markets becomes a bit set
(one ``long`` per 64 markets), and one aggregate per market sums, bit by bit,
the sets of the models it lists: the sum at bit ``j`` is the number of models
the market shares with market ``j``.  Every step is a hash aggregate with a
map-side partial step or a join on the model, and the rows never multiply.

The market codes are collected to number the bits; they are bounded by the
number of countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.graph import materialize


def market_codes(df: DataFrame) -> list[str]:
    """The sorted distinct market codes (a list bounded by the number of countries)."""
    return sorted(r[0] for r in df.select("country_code").distinct().collect() if r[0] is not None)


def market_index(codes: list[str]) -> Column:
    """0-based position of ``country_code`` in ``codes``."""
    return F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("country_code")) - 1


def model_market_bits(pairs: DataFrame, codes: list[str]) -> DataFrame:
    """Per model, its markets as bit words ``_w0, _w1, ...`` (64 markets per word)."""
    idx = market_index(codes)
    words = (len(codes) + 63) // 64
    one = F.lit(1).cast("long")
    aggs = [
        F.bit_or(F.when(F.floor(idx / 64) == w, F.call_function("shiftleft", one, (idx % 64).cast("int")))
                 .otherwise(F.lit(0).cast("long"))).alias(f"_w{w}")
        for w in range(words)
    ]
    return pairs.groupBy("model_number").agg(*aggs)


def pair_shared_counts(pairs: DataFrame) -> DataFrame:
    """(market_a, market_b, shared_models) for every ordered pair of markets, the diagonal included.

    ``pairs`` holds distinct (country_code, model_number).  On the diagonal,
    ``shared_models`` is the market's own range size.
    """
    codes = market_codes(pairs)
    bits = model_market_bits(pairs, codes)
    sums = pairs.join(bits, "model_number").groupBy("country_code").agg(*[
        F.sum(F.shiftright(F.col(f"_w{j // 64}"), j % 64).bitwiseAND(F.lit(1))).alias(f"_s{j}")
        for j in range(len(codes))
    ])
    sums = materialize(sums)  # one row per market, read by every use of the result
    cells = F.array(*[
        F.struct(F.lit(code).alias("market_b"), F.col(f"_s{j}").cast("long").alias("shared_models"))
        for j, code in enumerate(codes)
    ])
    return (
        sums.select(F.col("country_code").alias("market_a"), F.explode(cells).alias("_c"))
        .select("market_a", "_c.market_b", "_c.shared_models")
    )
