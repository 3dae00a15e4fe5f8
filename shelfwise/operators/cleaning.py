"""Cleaning rules for delivered market files, shared by the CSV and table sources.

Per file: roll-up files are skipped, and a file that cannot be used is
rejected whole (no header, a required column missing, or a line with a
non-empty field beyond the header).  Per line: missing-value tokens become
null, the market is taken from the file name, lines missing a name, model
number or price are dropped, and rows equal in every column are kept once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import missing_token_literals, null_if_missing
from shelfwise.schema import (
    CLEANED_COLUMNS,
    FEED_COLUMNS,
    MARKET_PREFIX,
    REQUIRED_COLUMNS,
    ROLLUP_MARKER,
)

KEPT, SKIPPED, REJECTED = "kept", "skipped", "rejected"


def is_rollup(file_name: Column) -> Column:
    """Roll-up files repeat other markets' lines; their name contains the marker in any case."""
    return F.lower(file_name).contains(ROLLUP_MARKER)


def reject_reason(header: Column, has_extra_field: Column) -> Column:
    """Why a file is unusable, the first that applies, or null for a usable file."""
    has_all = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_all = has_all & F.array_contains(header, name)
    return (
        F.when(header.isNull() | (F.size(header) == 0), F.lit("no_header"))
        .when(~has_all, F.lit("missing_column"))
        .when(has_extra_field, F.lit("extra_field"))
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Adds ``status`` (kept, skipped or rejected) and ``reason`` to the files."""
    reason = reject_reason(F.col("header"), F.col("has_extra_field"))
    rollup = is_rollup(F.col("file_name"))
    return files.select(
        "*",
        F.when(rollup, F.lit(SKIPPED)).when(reason.isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(KEPT)).alias("status"),
        F.when(~rollup, reason).alias("reason"),
    )


def market_from_file_name(file_name: Column) -> Column:
    """The market column of the cleaned stage: the file name without '.csv'."""
    return F.replace(file_name, F.lit(".csv"), F.lit(""))


def market_code(file_name: Column, prefix: str = MARKET_PREFIX) -> Column:
    """The market code: the file name without the brand prefix and '.csv'."""
    return F.replace(market_from_file_name(file_name), F.lit(prefix), F.lit(""))


def lines_of_kept_files(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Lines of kept files with their file's name, drop and arrival time.

    The file table has one short row per file and is sent to all tasks, so that
    lines are not shuffled.
    """
    kept = classified.where(F.col("status") == KEPT).select("file_path", "file_name", "drop_id", "received_at")
    return lines.join(F.broadcast(kept), "file_path")


def map_missing_tokens(lines: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Whole-field missing-value tokens become null in the text data columns present."""
    text = {f.name for f in lines.schema.fields if f.dataType.typeName() == "string"}
    tokens = missing_token_literals()
    return lines.withColumns({c: null_if_missing(F.col(c), tokens) for c in columns if c in text})


def complete(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Drops lines that lack any required field."""
    return df.dropna(how="any", subset=list(required))


def cleaned_rows(lines: DataFrame, classified: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Complete rows of kept files in cleaned-stage columns and ``also``, repeats not yet removed."""
    kept = map_missing_tokens(lines_of_kept_files(lines, classified))
    tagged = kept.withColumn("country_code", market_from_file_name(F.col("file_name")))
    return complete(tagged).select(*CLEANED_COLUMNS, *also)


def row_digest(columns: Iterable[str]) -> Column:
    """A SHA-256 digest of text columns: equal for rows that are equal in all of them, nulls equal.

    Each text goes in with its length, so that no two different rows read the same.
    """
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def model_bucket(buckets: int) -> Column:
    """The bucket that Spark stores a model's rows in, in a table of so many ``buckets``."""
    return F.pmod(F.hash("model_number"), F.lit(buckets))


def clean_catalogue(lines: DataFrame, classified: DataFrame, columns: tuple[str, ...] = CLEANED_COLUMNS,
                    model_buckets: int | None = None) -> DataFrame:
    """The cleaned stage: complete rows of kept files, each distinct row once.

    The deduplication compares every column, the market included, so the same
    line delivered in two drops is kept once while size variants stay.  Rows are
    dealt by market and model in the order of their files: lines of one model
    share most of their text, so side by side they take little room in the shuffle.

    With fewer ``columns`` there is still one row for each row of the stage, but
    only these columns and a digest of the others are shuffled.

    With ``model_buckets`` rows are dealt by market and model bucket, so that a table
    bucketed by model takes them as they lie.
    """
    rows = cleaned_rows(lines, classified)
    if model_buckets:
        bucketed = rows.withColumn("_bucket", model_bucket(model_buckets))
        return bucketed.repartition("country_code", "_bucket").dropDuplicates().drop("_bucket")
    if set(columns) == set(CLEANED_COLUMNS):
        return rows.repartition("country_code", "model_number").dropDuplicates()
    return rows.select(row_digest(CLEANED_COLUMNS).alias("_row"), *columns).distinct().select(*columns)


def ingest_audit(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per listed CSV file: ``file_path``, ``status`` and ``rows_kept``.

    ``rows_kept`` counts a kept file's complete lines after removing rows equal
    in all columns within that file; it is 0 for skipped and rejected files.
    """
    kept = map_missing_tokens(lines_of_kept_files(lines, classified))
    tagged = kept.withColumn("country_code", market_from_file_name(F.col("file_name")))
    per_file = (
        complete(tagged).select("file_path", row_digest(CLEANED_COLUMNS).alias("_row")).distinct()
        .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_kept"))
    )
    return (
        classified.select("file_path", "status")
        .join(per_file, "file_path", "left")
        .select("file_path", "status", F.coalesce(F.col("rows_kept"), F.lit(0)).cast("long").alias("rows_kept"))
    )


def rejected_files(classified: DataFrame) -> DataFrame:
    """The files rejected whole, with the reason."""
    return classified.where(F.col("status") == REJECTED).select("file_path", "reason")


def kept_lines(lines: DataFrame, classified: DataFrame, prefix: str = MARKET_PREFIX) -> DataFrame:
    """Complete lines of kept files with market code, drop and arrival time.

    This is the line-level view used by history and feed-quality reports:
    repeats are kept, and the market is the file name without the brand prefix
    and '.csv'.
    """
    kept = map_missing_tokens(lines_of_kept_files(lines, classified))
    return complete(kept).withColumn("country_code", market_code(F.col("file_name"), prefix))
