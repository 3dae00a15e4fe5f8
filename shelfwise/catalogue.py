"""The catalogue stages built from landed feed tables.

``processed_from_tables`` runs the cleaning and enrichment rules on the
``feed_files`` / ``listings`` / ``fx_rates`` tables of a folder and returns the
processed catalogue as a lazy DataFrame.

Reports that collapse rows to a grain of distinct values (price points, model
sets, minimum and maximum prices) give the same result whether or not rows
equal in every column were removed first, because removing such a row never
removes a value.  They read the catalogue with ``distinct_rows=False``, which
lets Catalyst prune the scan to the handful of columns they use instead of
deduplicating full rows (descriptions included) first.  Reports that count
rows use the deduplicated catalogue, with its core columns where these are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import classify_files, clean_catalogue, cleaned_rows, kept_lines
from shelfwise.operators.enrichment import enrich_catalogue
from shelfwise.schema import CLEANED_COLUMNS, MARKET_PREFIX, PROCESSED_COLUMNS
from shelfwise.sources.feed_tables import delivered_files, feed_lines, read_feed_tables, read_rates


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"


def classified_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files with their kept / skipped / rejected status and reason."""
    t = read_feed_tables(spark, tables_dir)
    return classify_files(delivered_files(t.feed_files, t.listings))


def cleaned_from_tables(spark: SparkSession, tables_dir: str, distinct_rows: bool = True,
                        columns: tuple[str, ...] = CLEANED_COLUMNS, model_buckets: int | None = None) -> DataFrame:
    """The cleaned stage, or ``columns`` of it, from landed tables (see ``operators.cleaning``)."""
    t = read_feed_tables(spark, tables_dir)
    files = classify_files(delivered_files(t.feed_files, t.listings))
    lines = feed_lines(t.listings, session_time_zone(spark))
    return clean_catalogue(lines, files, columns, model_buckets) if distinct_rows else cleaned_rows(lines, files).select(*columns)


def processed_from_tables(spark: SparkSession, tables_dir: str, distinct_rows: bool = True,
                          prefix: str = MARKET_PREFIX, core_only: bool = False, model_buckets: int | None = None) -> DataFrame:
    """The processed catalogue from landed tables and the rate lookup.

    With ``core_only`` it has ``PROCESSED_COLUMNS`` alone, and no other column is shuffled.
    With ``model_buckets`` rows lie as a serving table of so many buckets stores them.
    """
    columns = tuple(c for c in CLEANED_COLUMNS if c in PROCESSED_COLUMNS) if core_only else CLEANED_COLUMNS
    cleaned = cleaned_from_tables(spark, tables_dir, distinct_rows, columns, model_buckets)
    return enrich_catalogue(cleaned, read_rates(spark, tables_dir), prefix)


def kept_lines_from_tables(spark: SparkSession, tables_dir: str, prefix: str = MARKET_PREFIX) -> DataFrame:
    """Complete lines of kept files with market code, drop, arrival and capture time.

    Unlike the cleaned stage, repeats are kept and ``captured_at`` stays a time
    stamp; ``file_path`` and ``line_no`` identify each line.
    """
    t = read_feed_tables(spark, tables_dir)
    files = classify_files(delivered_files(t.feed_files, t.listings))
    lines = t.listings.select("file_path", "line_no", "product_name", "model_number", "price_local",
                             "sale_price_local", "size_label", "category", "captured_at")
    return kept_lines(lines, files, prefix)


def ingest_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered CSV file with its status and kept-row count, from landed tables."""
    from shelfwise.operators.cleaning import ingest_audit

    t = read_feed_tables(spark, tables_dir)
    files = classify_files(delivered_files(t.feed_files, t.listings))
    return ingest_audit(feed_lines(t.listings, session_time_zone(spark)), files)


def kept_file_lines(spark: SparkSession, tables_dir: str, complete_only: bool = False,
                    prefix: str = MARKET_PREFIX) -> DataFrame:
    """All fields of the lines of kept files, missing-value tokens mapped, with the market code.

    With ``complete_only`` lines lacking a name, model number or price are dropped.
    """
    from shelfwise.operators.cleaning import complete, lines_of_kept_files, map_missing_tokens, market_code

    t = read_feed_tables(spark, tables_dir)
    files = classify_files(delivered_files(t.feed_files, t.listings))
    mapped = map_missing_tokens(lines_of_kept_files(t.listings.drop("country_code"), files))
    mapped = mapped.withColumn("country_code", market_code(F.col("file_name"), prefix))
    return complete(mapped) if complete_only else mapped


def raw_kept_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of kept files exactly as delivered (no token mapping), with their file's arrival time."""
    from shelfwise.operators.cleaning import lines_of_kept_files

    t = read_feed_tables(spark, tables_dir)
    files = classify_files(delivered_files(t.feed_files, t.listings))
    return lines_of_kept_files(t.listings, files)


def kept_files_with_market(spark: SparkSession, tables_dir: str, prefix: str = MARKET_PREFIX) -> DataFrame:
    """Kept files with their market code, drop and arrival time."""
    from shelfwise.operators.cleaning import KEPT, market_code

    files = classified_files(spark, tables_dir).where(F.col("status") == KEPT)
    return files.select("file_path", "file_name", "drop_id", "received_at",
                        market_code(F.col("file_name"), prefix).alias("country_code"))
