"""Model-based analyses: a controlled price index, market groups, outliers, classifiers and clusters."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shelfwise.operators.fixed_effects import market_effects
from shelfwise.operators.graph import connected_components, materialize
from shelfwise.operators.grains import price_points
from shelfwise.operators.quantiles import exact_median
from shelfwise.plans.assortment import market_pair_overlap
from shelfwise.plans.pricing import BAND_LABELS, price_band

CATEGORIES = ("Footwear", "Apparel", "Equipment")


def cross_market_price_index(df: DataFrame, base: str = "US") -> DataFrame:
    """Market price level controlling for assortment: ``exp(a[market])`` from ``log p = a + b[model]``.

    Fitted by least squares over the price points with a positive dollar
    price, every point weighing 1, ``a[base] = 0``; only markets connected to
    the base through shared models have a row.
    """
    obs = (
        price_points(df).where(F.col("current_price_usd") > 0)
        .select("country_code", "model_number", F.log("current_price_usd").alias("y"))
    )
    effects = market_effects(obs, base)
    return effects.select("country_code", F.col("n_obs").alias("points"), F.exp("effect").alias("price_index"))


def market_similarity_groups(df: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Markets grouped by high range overlap, directly or through other markets.

    Two markets are linked when the Jaccard similarity of their model sets is
    at least ``min_jaccard``; a group is named after its smallest market code.
    """
    pairs = market_pair_overlap(df)
    edges = pairs.where(F.col("jaccard") >= min_jaccard).select(
        F.col("market_a").alias("src"), F.col("market_b").alias("dst"))
    vertices = df.select(F.col("country_code").alias("id")).distinct()
    # Both tables are bounded by the number of markets (squared for the edges);
    # materialising them stops every propagation round from recomputing them.
    groups = connected_components(materialize(vertices), materialize(edges))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("country_code"), F.col("component").alias("group_id"), "group_size")


def price_outliers(df: DataFrame, min_points: int = 5, cutoff: float = 3.5) -> DataFrame:
    """Price points far from the same model's other prices on a robust log scale.

    ``robust_z = |x - M| / (1.4826 * D)`` with ``x`` the log price, ``M`` the
    model's median log price and ``D`` the median absolute deviation; models
    with fewer than ``min_points`` points or ``D = 0`` are skipped.  Both
    medians are exact and never gather a model's points in one task.
    """
    pts = price_points(df).where(F.col("current_price_usd") > 0).withColumn("_x", F.log("current_price_usd"))
    sizes = pts.groupBy("model_number").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_points)
    center = exact_median(pts.join(sizes, "model_number"), ["model_number"], "_x", "_m")
    dev = pts.join(center, "model_number").withColumn("_ad", F.abs(F.col("_x") - F.col("_m")))
    spread = exact_median(dev, ["model_number"], "_ad", "_d").where(F.col("_d") > 0)
    z = F.col("_ad") / (F.lit(1.4826) * F.col("_d"))
    return (
        dev.join(spread, "model_number")
        .select("country_code", "model_number", "current_price_usd", z.alias("robust_z"))
        .where(F.col("robust_z") > cutoff)
    )


def fold_text(s: str | None) -> str | None:
    """Compatibility-decomposed, accents removed, case-folded, blanks collapsed."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.casefold().split())


@pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Arrow-batched ``fold_text`` (Spark has no Unicode normalisation function)."""
    return names.map(fold_text)


def with_name_tokens(df: DataFrame, name: str = "product_name", out: str = "tokens") -> DataFrame:
    """Adds the words and padded character trigrams of the folded name as an array column."""
    folded = F.col("_folded")
    words = F.filter(F.split(folded, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(folded) - 2, F.lit(1))),
                        lambda i: F.concat(F.lit("#"), F.substring(folded, i, F.lit(3))))
    return (
        df.withColumn("_folded", F.concat(F.lit(" "), folded_name(F.col(name)), F.lit(" ")))
        .withColumn(out, F.concat(words, grams))
        .drop("_folded")
    )


def train_category_model(labelled: DataFrame, num_features: int = 1 << 18) -> PipelineModel:
    """Multinomial naive Bayes on hashed name tokens; ``labelled`` has ``product_name`` and ``category``."""
    data = with_name_tokens(labelled.select("product_name", "category"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
    ])
    return pipeline.fit(data)


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_category`` to rows with a ``product_name``."""
    labels = model.stages[0].labels
    scored = model.transform(with_name_tokens(rows))
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(scored).drop("tokens", "features", "rawPrediction", "probability", "prediction")


def labelled_names(df: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Distinct (product_name, category) pairs with a known category."""
    return df.where(F.col("category").isin(*categories)).select("product_name", "category").distinct()


def category_from_name(df: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Predicted category for the distinct (market, model, name) rows whose category is missing."""
    model = train_category_model(labelled_names(df, categories))
    missing = df.where(F.col("category").isNull()).select("country_code", "model_number", "product_name").distinct()
    return predict_category(model, missing).select("country_code", "model_number", "product_name",
                                                   "predicted_category")


def market_price_profiles(df: DataFrame, categories=CATEGORIES, labels=BAND_LABELS) -> DataFrame:
    """Per market: mean log dollar price per category and the share of price points per band."""
    pts = (
        df.where(F.col("current_price_usd") > 0)
        .select("country_code", "model_number", "current_price_usd", "category").distinct()
        .withColumn("_lp", F.log("current_price_usd"))
        .withColumn("_band", price_band(F.col("current_price_usd"), labels=labels))
    )
    aggs = [F.avg("_lp").alias("mean_log_price")]
    aggs += [F.avg(F.when(F.col("category") == c, F.col("_lp"))).alias(f"_cat{i}") for i, c in enumerate(categories)]
    aggs += [F.avg((F.col("_band") == b).cast("double")).alias(f"band{i + 1}_share") for i, b in enumerate(labels)]
    prof = pts.groupBy("country_code").agg(*aggs)
    return prof.select(
        "country_code", "mean_log_price",
        *[F.coalesce(F.col(f"_cat{i}"), F.col("mean_log_price")).alias(f"{c.lower()}_log_price")
          for i, c in enumerate(categories)],
        *[f"band{i + 1}_share" for i in range(len(labels))])


def market_price_clusters(df: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Markets clustered (k-means on standardised profiles) by price level across categories and bands."""
    prof = materialize(market_price_profiles(df))  # one row per market, read by every fitting pass
    feats = [c for c in prof.columns if c != "country_code"]
    n = prof.count()
    if n == 0:
        return prof.withColumn("cluster", F.lit(None).cast("int"))
    assembled = VectorAssembler(inputCols=feats, outputCol="_raw").transform(prof)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    data = scaled.transform(assembled)
    model = KMeans(featuresCol="_features", predictionCol="cluster", k=max(1, min(k, n)), seed=seed).fit(data)
    return model.transform(data).select("country_code", F.col("cluster").cast("int"), *feats)
