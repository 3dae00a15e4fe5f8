"""Assortment reports: range size, exclusives, reach and overlap between markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import half_up_ratio
from shelfwise.operators.grains import market_models
from shelfwise.operators.graph import materialize
from shelfwise.operators.market_sets import market_codes, pair_shared_counts


def assortment_size(df: DataFrame) -> DataFrame:
    """Distinct models per market, markets without a rate included."""
    return (
        df.groupBy("country_code").agg(F.count_distinct("model_number").alias("total_unique_models"))
        .orderBy(F.desc("total_unique_models"), "country_code")
    )


def model_reach(df: DataFrame) -> DataFrame:
    """For every model, the number of markets listing it and the greatest such market.

    When only one market lists the model, ``exclusive_country`` is that market.
    """
    return df.groupBy("model_number").agg(
        F.count_distinct("country_code").alias("num_countries"),
        F.max("country_code").alias("exclusive_country"))


def market_exclusives(df: DataFrame) -> DataFrame:
    """Models listed in exactly one market, counted per market."""
    return (
        model_reach(df).where(F.col("num_countries") == 1)
        .groupBy(F.col("exclusive_country").alias("country_code"))
        .agg(F.count(F.lit(1)).alias("total_exclusive_models"))
        .orderBy(F.desc("total_exclusive_models"), "country_code")
    )


def exclusive_models_list(df: DataFrame) -> DataFrame:
    """Every single-market model with its market, distinct sizes and row count."""
    return (
        df.groupBy("model_number")
        .agg(F.count_distinct("country_code").alias("_markets"),
             F.max("country_code").alias("country_code"),
             F.count_distinct("size_label").alias("sizes"),
             F.count(F.lit(1)).alias("total_rows"))
        .where(F.col("_markets") == 1)
        .select("model_number", "country_code", "sizes", "total_rows")
    )


def reach_histogram(df: DataFrame) -> DataFrame:
    """Models that are local (1 market), regional (2-9) or global (10+), with shares."""
    n = F.col("num_countries")
    bucket = F.when(n == 1, F.lit("1")).when(n <= 9, F.lit("2-9")).otherwise(F.lit("10+"))
    counts = model_reach(df).groupBy(bucket.alias("reach_bucket")).agg(F.count(F.lit(1)).alias("models"))
    total = F.sum("models").over(Window.partitionBy())
    return counts.select("reach_bucket", "models", half_up_ratio(F.col("models") * 100, total, 2).alias("share"))


def overlap_counts(df: DataFrame, a: str = "GB", b: str = "FR") -> DataFrame:
    """One row: range sizes of markets ``a`` and ``b`` and the models they share.

    One scan and one aggregation by model; a market with no rows gives zeros.
    """
    flags = (
        df.where(F.col("country_code").isin(a, b))
        .groupBy("model_number")
        .agg(F.bool_or(F.col("country_code") == a).alias("_in_a"),
             F.bool_or(F.col("country_code") == b).alias("_in_b"))
    )
    return flags.agg(
        F.count_if("_in_a").alias("a_models"),
        F.count_if("_in_b").alias("b_models"),
        F.count_if(F.col("_in_a") & F.col("_in_b")).alias("shared_models"))


def assortment_overlap(df: DataFrame, a: str = "GB", b: str = "FR") -> DataFrame:
    """Range sizes of two markets and their shared models, columns named after the markets."""
    return overlap_counts(df, a, b).select(
        F.col("a_models").alias(f"{a.lower()}_total_models"),
        F.col("b_models").alias(f"{b.lower()}_total_models"),
        "shared_models")


def overlap_share(df: DataFrame, a: str = "GB", b: str = "FR") -> DataFrame:
    """Shared models as a percentage of each range and of their union (null for an empty base)."""
    c = overlap_counts(df, a, b)
    shared = F.col("shared_models") * 100
    union = F.col("a_models") + F.col("b_models") - F.col("shared_models")
    return c.select(
        half_up_ratio(shared, F.col("a_models"), 2).alias("share_of_a"),
        half_up_ratio(shared, F.col("b_models"), 2).alias("share_of_b"),
        half_up_ratio(shared, union, 2).alias("share_of_union"))


def market_pair_overlap(df: DataFrame) -> DataFrame:
    """Range sizes, shared models and Jaccard similarity for every pair of markets.

    Computed without emitting market pairs per model: each model's markets
    become a bit set, and per market one aggregate sums the bits of the sets
    of its models (see ``market_sets``).  The output has one row per pair of
    markets, which is bounded by the square of the number of markets.
    """
    pairs = pair_shared_counts(market_models(df))
    sizes = pairs.where(F.col("market_a") == F.col("market_b")).select(
        F.col("market_a").alias("_m"), F.col("shared_models").alias("_size"))
    out = (
        pairs.where(F.col("market_a") < F.col("market_b"))
        .join(sizes.select(F.col("_m").alias("market_a"), F.col("_size").alias("a_models")), "market_a")
        .join(sizes.select(F.col("_m").alias("market_b"), F.col("_size").alias("b_models")), "market_b")
    )
    union = F.col("a_models") + F.col("b_models") - F.col("shared_models")
    return out.select(
        "market_a", "market_b", "a_models", "b_models", "shared_models",
        F.when(union > 0, F.col("shared_models") / union).alias("jaccard"))


def category_mix_by_market(df: DataFrame) -> DataFrame:
    """Each market's distinct models per category and their share of its range."""
    per_cat = (
        df.groupBy("country_code", "category").agg(F.count_distinct("model_number").alias("models"))
    )
    per_market = df.groupBy("country_code").agg(F.count_distinct("model_number").alias("_range"))
    return (
        per_cat.join(per_market, "country_code")
        .select("country_code", "category", "models",
                half_up_ratio(F.col("models") * 100, F.col("_range"), 2).alias("share"))
    )


def unrated_markets(df: DataFrame) -> DataFrame:
    """Markets without a rate, which vanish from the dollar reports, with their size."""
    return (
        df.where(F.col("exchange_rate_to_usd").isNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("model_number").alias("total_models"))
        .orderBy(F.desc("total_rows"), "country_code")
    )


def market_row_counts(df: DataFrame, n: int = 5) -> DataFrame:
    """Load check: row counts of the ``n`` smallest market codes, in ascending order."""
    return (
        df.groupBy("country_code").agg(F.count(F.lit(1)).alias("total_rows"))
        .orderBy("country_code").limit(n)
    )


def approx_assortment_size(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct models per market estimated with HyperLogLog++ (relative standard deviation ``rsd``).

    Each task keeps a fixed-size sketch per market, so no model list is ever
    shuffled; small ranges are counted almost exactly by the sparse encoding.
    """
    return df.groupBy("country_code").agg(
        F.approx_count_distinct("model_number", rsd).alias("approx_unique_models"))


def catalogue_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null and distinct counts of each column, in one pass.

    The columns are unpivoted to (column_name, value as text) so that all the
    distinct counts share one aggregation keyed by column and value.
    """
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (
        long.groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("total_rows"),
             F.count_if(F.col("value").isNull()).alias("null_count"),
             F.count_distinct("value").alias("distinct_count"))
        .orderBy(order)
    )


def processed_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of six key columns in ascending order, nulls first, false before true."""
    cols = ["country_code", "model_number", "is_on_sale", "discount_percent", "price_usd", "current_price_usd"]
    return df.select(*cols).orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)


def model_code(model_number: Column) -> Column:
    """A model number without outer white space and with ASCII letters in upper case."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_replace(model_number, r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", ""), letters, letters.upper())


def model_code_variants(lines: DataFrame) -> DataFrame:
    """Model numbers that differ only in the case of ASCII letters or in outer white space.

    ``false_exclusives`` counts the spellings that one market alone uses while
    the code itself is sold in several, which reports would call exclusive.
    """
    by_text = (
        lines.groupBy(model_code(F.col("model_number")).alias("model_code"), "model_number")
        .agg(F.collect_set("country_code").alias("_markets"))
    )
    markets = F.size(F.array_distinct(F.flatten(F.collect_list("_markets")))).cast("long")
    return (
        by_text.groupBy("model_code")
        .agg(F.array_sort(F.collect_list("model_number")).alias("spellings"), markets.alias("markets"),
             F.count_if(F.size("_markets") == 1).alias("_single"))
        .where(F.size("spellings") > 1)
        .select("model_code", "spellings", "markets",
                F.when(F.col("markets") > 1, F.col("_single")).otherwise(F.lit(0)).alias("false_exclusives"))
    )


def range_gap_candidates(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` models missing from each market's range that the markets most like it list.

    Two markets are as alike as the share of their models that both list.  A
    missing model scores the likeness of the markets that list it, as a share of
    the likeness of all other markets.  Each model is scored for all markets at
    once, so rows never multiply by pairs of markets; only the table of
    likenesses, markets by markets, reaches the Spark driver.
    """
    ranges = materialize(lines.select("country_code", model_code(F.col("model_number")).alias("model_number")).distinct())
    codes = market_codes(ranges)
    if not codes:
        return lines.sparkSession.createDataFrame([], "country_code string, position int, model_code string, score double, markets_listing long")
    shared = {(r.market_a, r.market_b): r.shared_models for r in pair_shared_counts(ranges).collect()}
    likeness = {(a, b): n / (shared[a, a] + shared[b, b] - n) for (a, b), n in shared.items() if a != b}
    total = {a: sum(likeness[a, b] for b in codes if b != a) or 1.0 for a in codes}
    shares = lines.sparkSession.createDataFrame(
        [(b, [0.0 if a == b else likeness[a, b] / total[a] for a in codes]) for b in codes], "country_code string, shares array<double>")
    scored = ranges.join(shares, "country_code").groupBy("model_number").agg(
        F.collect_set("country_code").alias("listed_in"),
        F.array(*[F.struct(F.lit(a).alias("country_code"), F.round(F.sum(F.col("shares")[i]), 6).alias("score")) for i, a in enumerate(codes)]).alias("scores"))
    best = Window.partitionBy("country_code").orderBy(F.desc("score"), "model_code")
    return (
        scored.select(F.col("model_number").alias("model_code"), "listed_in", F.explode("scores").alias("s"))
        .where("s.score > 0 and not array_contains(listed_in, s.country_code)")
        .select("s.country_code", "model_code", "s.score", F.size("listed_in").cast("long").alias("markets_listing"))
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
        .select("country_code", "position", "model_code", "score", "markets_listing")
    )


def product_master(lines: DataFrame) -> DataFrame:
    """One record per model from all markets' lines: usual texts, and all sizes, barcodes and markets.

    The usual name, category, colour and description are those on most lines, the
    smallest of several.  Equal texts are counted before they meet in their
    model, so a model with very many lines is spread over tasks.
    """
    usual = ("product_name", "category", "color", "description")
    trimmed = lambda c: F.regexp_replace(c, r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    coded = lines.withColumn("model_code", model_code(F.col("model_number")))
    texts = (
        coded.select("model_code", F.explode(F.array(*[F.struct(F.lit(c).alias("field"), trimmed(c).alias("text")) for c in usual])).alias("_t"))
        .where("_t.text is not null").groupBy("model_code", "_t").agg(F.count("*").alias("_n"))
        .groupBy("model_code").agg(*[
            F.min(F.when(F.col("_t.field") == c, F.struct(-F.col("_n"), F.col("_t.text").alias("text"))))["text"].alias(c) for c in usual])
    )
    every = lambda c, name: F.array_sort(F.collect_set(c)).alias(name)
    sets = coded.groupBy("model_code").agg(
        every("size_label", "sizes"), every("gtin", "barcodes"), every("country_code", "markets"), F.count("*").alias("lines"))
    return sets.join(texts, "model_code").select("model_code", *usual, "sizes", "barcodes", "markets", "lines")
