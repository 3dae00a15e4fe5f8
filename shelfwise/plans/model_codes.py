"""Recover missing model numbers from the barcodes of lines that have both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import KEPT, REJECTED, lines_of_kept_files, map_missing_tokens, market_code
from shelfwise.schema import REQUIRED_COLUMNS


def codes_by_barcode(lines: DataFrame) -> DataFrame:
    """For each ``gtin``, the model number on most of its kept lines; the smallest text of several."""
    counts = lines.where("gtin is not null").groupBy("gtin", "model_number").agg(F.count("*").alias("_lines"))
    best = F.min(F.struct((-F.col("_lines")).alias("rank"), "model_number"))
    return counts.groupBy("gtin").agg(best["model_number"].alias("recovered_model_number"))


def usable_but_for_models(classified: DataFrame) -> DataFrame:
    """The kept files and those rejected for no other reason than a header without model numbers."""
    others = [F.array_contains("header", c) for c in REQUIRED_COLUMNS if c != "model_number"]
    only_models = (F.col("status") == REJECTED) & (F.col("reason") == "missing_column") & ~F.col("has_extra_field")
    for has in others:
        only_models = only_models & has
    return classified.where((F.col("status") == KEPT) | only_models).withColumn("status", F.lit(KEPT))


def recover_model_numbers(lines: DataFrame, classified: DataFrame, known_lines: DataFrame) -> DataFrame:
    """Every line without a model number, with the one that its barcode has elsewhere.

    ``lines`` are all delivered lines, ``classified`` their files and
    ``known_lines`` the kept lines to learn from.  Lines without a barcode, or
    with one that no kept line has, stay with null.
    """
    usable = map_missing_tokens(lines_of_kept_files(lines.select("file_path", "line_no", "model_number", "gtin"), usable_but_for_models(classified)))
    open_lines = usable.where("model_number is null").select("file_path", "line_no", market_code(F.col("file_name")).alias("country_code"), "gtin")
    # Lines without a barcode match nothing; joined, they would all meet in one task.
    found = open_lines.where("gtin is not null").join(codes_by_barcode(known_lines), "gtin", "left")
    columns = ["file_path", "line_no", "country_code", "gtin", "recovered_model_number"]
    return found.select(*columns).unionByName(
        open_lines.where("gtin is null").withColumn("recovered_model_number", F.lit(None).cast("string")).select(*columns))
