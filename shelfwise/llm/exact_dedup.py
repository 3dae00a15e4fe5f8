"""Exact deduplication of texts: one document of each group of equal texts stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of white space that are not already one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def md5_key(text: Column) -> Column:
    """128-bit content hash."""
    return F.unhex(F.md5(text.cast("binary")))


def text_sha256(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lowercase hex."""
    return F.sha2(normalised_text(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = md5_key) -> DataFrame:
    """Say for every document which document of its text stays.

    Texts are equal when identical after ``normalised_text``.  Documents are
    grouped by ``content_hash``; each group's smallest and largest text are
    compared byte for byte.  If they differ, texts of one group collided and
    that group alone is split by its full texts.  The smallest id of equal texts stays.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256, one row per
    input row.  Rows that repeat an id with its text are all counted and share
    ``kept``.  A null id stays only where no equal text has an id.
    Other columns are ignored.

    Texts are combined before the shuffle, so a text that fills a large part of
    the table sends one row per task.  The join back carries ids and hashes only.
    """
    text = normalised_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc"), text.alias("norm")).withColumn("key", content_hash(F.col("norm")))
    groups = rows.groupBy("key").agg(F.min("doc").alias("keep_id"), F.count("*").alias("group_size"),
                                     F.min("norm").alias("first"), F.max("norm").alias("last")).select(
        "key", "keep_id", "group_size", (F.col("first") != F.col("last")).alias("collided")).checkpoint()
    small = rows.select("doc", "key", F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"))
    found = small.join(groups.where("not collided"), "key")
    if not groups.where("collided").isEmpty():
        mixed = rows.join(groups.where("collided").select("key"), "key")
        exact = mixed.groupBy("key", "norm").agg(F.min("doc").alias("keep_id"), F.count("*").alias("group_size"))
        split = mixed.withColumn("text_sha256", F.sha2(F.col("norm").cast("binary"), 256)).join(exact, ["key", "norm"])
        found = found.select("doc", "text_sha256", "keep_id", "group_size").union(
            split.select("doc", "text_sha256", "keep_id", "group_size"))
    return found.select(F.col("doc").alias(id_col), "keep_id", "group_size",
                        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
