"""Report jobs over a folder of landed feed tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
``feed_files``, ``listings`` and ``fx_rates`` Parquet tables, and returns the
report as a DataFrame with the report's default parameters.  Some write
intermediate tables to the shared work folder while they are built.  The
functions in ``shelfwise.plans`` take the processed catalogue instead and
accept parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.catalogue import (
    classified_files,
    ingest_audit_from_tables,
    kept_file_lines,
    kept_files_with_market,
    kept_lines_from_tables,
    processed_from_tables,
    raw_kept_file_lines,
)
from shelfwise.operators import cleaning
from shelfwise.plans import analytics, assortment, dated, history, model_codes, pricing, product_cards, promotions, quality, range_sketches, sales
from shelfwise.plans.pipeline import read_processed, write_processed
from shelfwise.schema import PROCESSED_COLUMNS
from shelfwise.session import scratch_path
from shelfwise.sources.feed_tables import is_direct_csv, read_feed_tables


def _points_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed catalogue for reports that only look at distinct values."""
    return processed_from_tables(spark, tables_dir, distinct_rows=False)


def _core_rows_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core columns of the processed catalogue with repeated rows removed, for reports that count rows."""
    return processed_from_tables(spark, tables_dir, distinct_rows=True, core_only=True)


def enrich_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed catalogue's core columns, from its stage written by market."""
    path = scratch_path(spark, "processed")
    write_processed(_core_rows_view(spark, tables_dir).select(*PROCESSED_COLUMNS), path)
    return read_processed(spark, path)


def market_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.market_price_level(_points_view(spark, tables_dir))


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_gaps(_points_view(spark, tables_dir))


def model_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.model_prices(_points_view(spark, tables_dir))


def price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_segments(_points_view(spark, tables_dir))


def price_band_mix_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_band_mix(_points_view(spark, tables_dir))


def price_extremes_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_extremes_by_model(_points_view(spark, tables_dir))


def price_dispersion_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_dispersion_by_model(_points_view(spark, tables_dir))


def price_index_vs_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_index_vs_base(_points_view(spark, tables_dir), "US")


def market_pair_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.market_pair_price_gap(_points_view(spark, tables_dir))


def implied_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.implied_fx_rates(_points_view(spark, tables_dir))


def market_scale_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.market_scale_check(_points_view(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.approx_price_quantiles(_points_view(spark, tables_dir))


def sale_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.sale_breadth(_points_view(spark, tables_dir))


def markdown_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.markdown_depth(_points_view(spark, tables_dir))


def top_markdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.top_markdowns(_points_view(spark, tables_dir))


def top_k_markdowns_per_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.top_k_markdowns_per_market(_points_view(spark, tables_dir))


def discount_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.discount_depth_histogram(_points_view(spark, tables_dir))


def sale_breadth_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.sale_breadth_by_category(_points_view(spark, tables_dir))


def partial_size_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.partial_size_sales(_points_view(spark, tables_dir))


def assortment_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.assortment_size(_points_view(spark, tables_dir))


def market_exclusives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.market_exclusives(_points_view(spark, tables_dir))


def assortment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.assortment_overlap(_points_view(spark, tables_dir))


def overlap_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.overlap_share(_points_view(spark, tables_dir))


def market_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.market_row_counts(_core_rows_view(spark, tables_dir))


def model_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.model_reach(_points_view(spark, tables_dir))


def reach_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.reach_histogram(_points_view(spark, tables_dir))


def exclusive_models_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.exclusive_models_list(_core_rows_view(spark, tables_dir))


def market_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.market_pair_overlap(_points_view(spark, tables_dir))


def category_mix_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.category_mix_by_market(_points_view(spark, tables_dir))


def unrated_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.unrated_markets(_core_rows_view(spark, tables_dir))


def approx_assortment_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.approx_assortment_size(_points_view(spark, tables_dir))


def catalogue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.catalogue_profile(_core_rows_view(spark, tables_dir), list(PROCESSED_COLUMNS))


def processed_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.processed_preview(_core_rows_view(spark, tables_dir))


# History across deliveries, from kept lines of the landed tables.

def catalogue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.upsert_view(history.upsert_drops(kept_lines_from_tables(spark, tables_dir)))


def price_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_of_drops(kept_lines_from_tables(spark, tables_dir))


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_change_log(kept_lines_from_tables(spark, tables_dir))


def sale_start_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.sale_start_events(kept_lines_from_tables(spark, tables_dir))


def promotion_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.promotion_calendar(kept_lines_from_tables(spark, tables_dir))


def assortment_changes_between_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.assortment_changes(kept_files_with_market(spark, tables_dir),
                                      kept_lines_from_tables(spark, tables_dir))


def model_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.model_launches(kept_lines_from_tables(spark, tables_dir))


# Feed quality, from the landed tables.

def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_files(classified_files(spark, tables_dir))


def incomplete_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_lines_report(kept_file_lines(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_lines_report(raw_kept_file_lines(spark, tables_dir))


def price_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_parse_failures(kept_lines_from_tables(spark, tables_dir))


def swapped_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.swapped_price_rows(kept_lines_from_tables(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ff = read_feed_tables(spark, tables_dir).feed_files
    return quality.schema_drift_report(ff.where(is_direct_csv(F.col("file_path"), F.col("file_name"))))


def late_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_capture_report(raw_kept_file_lines(spark, tables_dir))


def drop_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    drops = read_feed_tables(spark, tables_dir).feed_files.select("drop_id").distinct()
    return quality.drop_completeness(classified_files(spark, tables_dir), drops)


def rollup_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_feed_tables(spark, tables_dir)
    files = t.feed_files.where(is_direct_csv(F.col("file_path"), F.col("file_name")))
    return quality.rollup_overlap_check(files, t.listings)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_audit_from_tables(spark, tables_dir)


def approx_distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_pages(read_feed_tables(spark, tables_dir).listings)


def sampled_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sampled_lines(kept_lines_from_tables(spark, tables_dir), 0.01, 7)


def locale_price_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.locale_price_repair(kept_lines_from_tables(spark, tables_dir))


def model_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.model_code_variants(kept_lines_from_tables(spark, tables_dir))


def recover_model_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_codes.recover_model_numbers(read_feed_tables(spark, tables_dir).listings, classified_files(spark, tables_dir),
                                             kept_file_lines(spark, tables_dir, complete_only=True))


def range_gap_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.range_gap_candidates(kept_lines_from_tables(spark, tables_dir))


def product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assortment.product_master(kept_file_lines(spark, tables_dir, complete_only=True))


def near_duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_cards.near_duplicate_products(spark.read.parquet(f"{tables_dir}/product_cards.parquet"))


def range_overlap_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of all deliveries, then the overlap of every two markets in the last 90 days."""
    path = scratch_path(spark, "range-sketches")
    range_sketches.store_range_sketches(kept_lines_from_tables(spark, tables_dir), path)
    return range_sketches.range_overlap_estimates(spark, path)


# With dated exchange rates and unit sales.

def dated_dollar_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = spark.read.parquet(f"{tables_dir}/fx_rates_daily.parquet")
    return dated.dated_dollar_prices(kept_lines_from_tables(spark, tables_dir), rates)


def price_inflation_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = spark.read.parquet(f"{tables_dir}/fx_rates_daily.parquet")
    return dated.price_inflation_index(kept_lines_from_tables(spark, tables_dir), rates)


def sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sell_through(spark.read.parquet(f"{tables_dir}/unit_sales.parquet"))


def price_elasticity_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_elasticity_of_sales(spark.read.parquet(f"{tables_dir}/unit_sales.parquet"))


def charged_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.charged_price_check(kept_lines_from_tables(spark, tables_dir), spark.read.parquet(f"{tables_dir}/unit_sales.parquet"))


def dollar_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sold, rates = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("unit_sales", "fx_rates_daily"))
    return sales.dollar_sales_report(kept_lines_from_tables(spark, tables_dir), sold, rates)


def sales_weighted_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_weighted_price_level(_core_rows_view(spark, tables_dir), spark.read.parquet(f"{tables_dir}/unit_sales.parquet"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.demand_forecast(spark.read.parquet(f"{tables_dir}/unit_sales.parquet"))


def market_currency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = spark.read.parquet(f"{tables_dir}/fx_rates_daily.parquet")
    return dated.market_currency_check(kept_lines_from_tables(spark, tables_dir), rates)


def markdown_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    sold = spark.read.parquet(f"{tables_dir}/unit_sales.parquet")
    return dated.markdown_uplift(kept_lines_from_tables(spark, tables_dir), sold)


# Model-based analyses.

def cross_market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_market_price_index(_points_view(spark, tables_dir), "US")


def market_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.market_similarity_groups(_points_view(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_outliers(_points_view(spark, tables_dir))


def category_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.category_from_name(_points_view(spark, tables_dir))


def market_price_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.market_price_clusters(_points_view(spark, tables_dir))
