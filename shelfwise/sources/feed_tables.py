"""Deliveries landed as tables: a file manifest and the files' data lines.

``feed_files`` has one row per delivered file (path, drop, arrival time and
header); ``listings`` has one row per data line with every field as the text
found in the file, null when the column is absent from the file's header or the
field is empty, and ``overflow`` holding a field beyond the header's width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CAPTURE_TIME_FORMAT, FEED_COLUMNS


# Declared schemas of the landed tables: reading with them skips schema
# inference, and a table that drifts from them fails loudly at the scan.
FEED_FILES_SCHEMA = (
    "file_path string, drop_id bigint, file_name string, received_at timestamp, "
    "header array<string>, n_bytes bigint"
)
LISTINGS_SCHEMA = (
    "file_path string, line_no int, product_id string, product_name string, model_number string, "
    "price_local string, sale_price_local string, size_label string, color string, category string, "
    "gtin string, rating string, review_count string, product_url string, description string, "
    "captured_at timestamp, country_code string, gender string, overflow string"
)
FX_RATES_SCHEMA = "country_code string, units_per_usd double"


@dataclass(frozen=True)
class FeedTables:
    """The landed tables of a set of deliveries and the rate lookup."""

    feed_files: DataFrame
    listings: DataFrame
    fx_rates: DataFrame


def read_feed_tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    """Read ``feed_files``, ``listings`` and ``fx_rates`` Parquet tables from a folder."""
    base = tables_dir.rstrip("/")
    return FeedTables(
        feed_files=spark.read.schema(FEED_FILES_SCHEMA).parquet(f"{base}/feed_files.parquet"),
        listings=spark.read.schema(LISTINGS_SCHEMA).parquet(f"{base}/listings.parquet"),
        fx_rates=spark.read.schema(FX_RATES_SCHEMA).parquet(f"{base}/fx_rates.parquet"),
    )


def read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``fx_rates`` lookup as (country_code, exchange_rate_to_usd)."""
    rates = spark.read.schema(FX_RATES_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/fx_rates.parquet")
    return rates.select("country_code", F.col("units_per_usd").cast("double").alias("exchange_rate_to_usd"))


def is_direct_csv(file_path: Column, file_name: Column) -> Column:
    """A file named ``*.csv`` lying directly inside a drop folder (``<root>/<drop>/<name>``).

    Files in sub-folders of a drop (such as ``old/``) copy earlier drops and
    are never read; nor is anything that is not named ``*.csv``.
    """
    return file_name.endswith(".csv") & (F.size(F.split(file_path, "/")) == 3)


def capture_text(ts: Column, session_tz: str) -> Column:
    """A capture time as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session zone."""
    utc_wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall, CAPTURE_TIME_FORMAT)


def delivered_files(feed_files: DataFrame, listings: DataFrame) -> DataFrame:
    """The CSV files directly inside drop folders, with their header and extra-field flag.

    ``has_extra_field`` is true when one of the file's lines has a non-empty
    field beyond the header's width.  The flag is a per-file aggregate with a
    map-side partial step, so a large file adds one row to the shuffle.
    """
    files = feed_files.where(is_direct_csv(F.col("file_path"), F.col("file_name")))
    extra = (
        listings.where(F.col("overflow").isNotNull() & (F.col("overflow") != ""))
        .groupBy("file_path").agg(F.lit(True).alias("has_extra_field"))
    )
    return (
        files.join(extra, "file_path", "left")
        .select(
            "file_path", "file_name", "drop_id", "received_at", "header",
            F.coalesce(F.col("has_extra_field"), F.lit(False)).alias("has_extra_field"),
        )
    )


def feed_lines(listings: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """The data lines in the raw text representation shared with the CSV source."""
    fields = [
        capture_text(F.col(c), session_tz).alias(c) if c == "captured_at" else F.col(c).cast("string").alias(c)
        for c in FEED_COLUMNS
    ]
    return listings.select("file_path", "line_no", *fields)
