"""Find product cards that describe one model under different model numbers.

Two cards are alike when they share many phrases of three words.  Instead of comparing
all cards, each looks only at its rarest phrases: cards that share at least the wanted
part of their phrases must share one of these.  Phrases that very many cards have, such
as a market's sentence on returns, are hardly ever among them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shelfwise.operators.graph import materialize

PHRASE = 3


@pandas_udf(T.StringType())
def _bare(texts: pd.Series) -> pd.Series:
    """Lower-cased texts without accents, in Arrow batches, as Spark has no Unicode normalisation."""
    return texts.map(lambda s: "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").lower())


def card_phrases(cards: DataFrame) -> DataFrame:
    """Columns card_id, model_number, color, phrases and size for cards with a colour and three words or more.

    ``phrases`` holds a hash of each distinct run of three words of name and
    description; case, accents and punctuation don't count.
    """
    text = F.concat_ws(" ", F.coalesce("product_name", F.lit("")), F.coalesce("description", F.lit("")))
    words = cards.where("color is not null").select(
        "card_id", "model_number", "color", F.regexp_extract_all(_bare(text), F.lit(r"[\p{L}\p{N}]+"), 0).alias("_words"))
    phrase = lambda at: F.xxhash64(F.slice("_words", at, PHRASE))
    return words.where(F.size("_words") >= PHRASE).select(
        "card_id", "model_number", "color", F.array_distinct(F.transform(F.sequence(F.lit(1), F.size("_words") - PHRASE + 1), phrase)).alias("phrases")
    ).withColumn("size", F.size("phrases"))


def near_duplicate_products(cards: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of cards of one colour and different model numbers that share ``min_similarity`` of their phrases.

    Returns card_a < card_b, model_a, model_b and similarity, the shared phrases
    divided by those in either card.  No pair is missed, and each is verified.
    """
    known = materialize(card_phrases(cards))
    each = known.select("card_id", "model_number", "color", "size", F.explode("phrases").alias("phrase"))
    spread = each.groupBy("color", "phrase").agg(F.count("*").alias("cards")).where("cards > 1")
    # Places count all phrases, the rarest first; those of a single card come before all others and can't match.
    shared = each.join(spread, ["color", "phrase"]).groupBy("card_id", "model_number", "color", "size").agg(
        F.sort_array(F.collect_list(F.struct("cards", "phrase"))).alias("_shared"))
    last = F.col("size") - F.ceil(F.col("size") * min_similarity) + 1  # a like card shares a phrase up to here
    rare = (shared.select("card_id", "model_number", "color", "size", (F.col("size") - F.size("_shared")).alias("_alone"), F.posexplode("_shared").alias("_at", "_entry"))
            .select("card_id", "model_number", "color", "size", F.col("_entry.phrase").alias("phrase"), (F.col("_alone") + F.col("_at") + 1).alias("place"))
            .where(F.col("place") <= last))
    a, b = rare.alias("a"), rare.alias("b")
    left = lambda side: F.col(f"{side}.size") - F.col(f"{side}.place")
    needed = min_similarity / (1 + min_similarity) * (F.col("a.size") + F.col("b.size"))
    pairs = (
        a.join(b, (F.col("a.color") == F.col("b.color")) & (F.col("a.phrase") == F.col("b.phrase")) & (F.col("a.card_id") < F.col("b.card_id"))
               & (F.col("a.model_number") != F.col("b.model_number"))
               # The first phrase in common leaves at most this many others to share.
               & (1 + F.least(left("a"), left("b")) >= needed - 1e-9))
        .select(F.col("a.card_id").alias("card_a"), F.col("b.card_id").alias("card_b")).distinct()
    )
    card = lambda side: known.select(F.col("card_id").alias(f"card_{side}"), F.col("model_number").alias(f"model_{side}"), F.col("phrases").alias(f"_{side}"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(card("a"), "card_a").join(card("b"), "card_b")
        .withColumn("similarity", common / (F.size("_a") + F.size("_b") - common))
        .where(F.col("similarity") >= min_similarity).select("card_a", "card_b", "model_a", "model_b", "similarity")
    )
