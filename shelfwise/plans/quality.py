"""Feed-quality reports: what the ingest drops, repeats, fails to parse or rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import half_up_ratio
from shelfwise.functions.prices import parse_marked_price, parse_price
from shelfwise.operators.cleaning import KEPT, REJECTED, is_rollup, market_code, row_digest
from shelfwise.schema import REQUIRED_COLUMNS

# Columns of a line that two copies of it share; the position, the file, the
# overflow and the (unreliable) market column of the file are not compared.
LINE_CONTENT = (
    "product_id", "product_name", "model_number", "price_local", "sale_price_local", "size_label",
    "color", "category", "gtin", "rating", "review_count", "product_url", "description",
    "captured_at", "gender",
)


def incomplete_lines_report(lines: DataFrame) -> DataFrame:
    """Lines of kept files dropped for a missing name, model number or price, per market and field.

    ``lines`` are lines of kept files after missing-value mapping, with the
    market code in ``country_code``.
    """
    missing = {c: F.col(c).isNull() for c in REQUIRED_COLUMNS}
    any_missing = missing["product_name"] | missing["model_number"] | missing["price_local"]
    return (
        lines.groupBy("country_code")
        .agg(*[F.count_if(m).alias(f"missing_{c}") for c, m in missing.items()],
             F.count_if(any_missing).alias("lines_dropped"))
        .where(F.col("lines_dropped") > 0)
    )


def duplicate_lines_report(lines: DataFrame, columns=LINE_CONTENT + ("country_code",)) -> DataFrame:
    """Exact repeated lines within each kept file (every field compared, nulls equal).

    One aggregation by (file, line content) with a map-side partial step, then
    a small one by file.
    """
    per_content = lines.groupBy("file_path", *columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_content.groupBy("file_path")
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines"))
    )


def price_parse_failures(lines: DataFrame) -> DataFrame:
    """Raw price texts of kept lines that do not parse, with their line counts, per market."""
    return (
        lines.where(parse_price(F.col("price_local")).isNull())
        .groupBy("country_code", F.col("price_local").alias("raw_price_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def swapped_price_rows(lines: DataFrame) -> DataFrame:
    """Lines whose parsed sale price exceeds the parsed list price, per market."""
    price = parse_price(F.col("price_local"))
    sale = parse_price(F.col("sale_price_local"))
    return (
        lines.where(price.isNotNull() & sale.isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("priced_pairs"), F.count_if(sale > price).alias("swapped"))
        .withColumn("swapped_share", half_up_ratio(F.col("swapped") * 100, F.col("priced_pairs"), 2))
    )


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Delivered CSV files grouped by their exact header, with missing required and extra columns."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    known = F.array(*[F.lit(c) for c in (*REQUIRED_COLUMNS, "sale_price_local")])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return (
        files.groupBy("header").agg(F.count(F.lit(1)).alias("n_files"))
        .select("header", "n_files",
                F.array_sort(F.array_except(required, header)).alias("missing_required"),
                F.array_sort(F.array_except(header, known)).alias("extra_columns"))
    )


def late_capture_report(lines: DataFrame, threshold_days: int = 7) -> DataFrame:
    """How old each kept file's lines were when the file arrived."""
    lag_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("captured_at"))
    return (
        lines.where(F.col("captured_at").isNotNull())
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"),
             (F.max(lag_us) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
             F.count_if(lag_us > F.lit(threshold_days * 86_400_000_000)).alias("stale_lines"))
    )


def drop_completeness(classified: DataFrame, all_drops: DataFrame) -> DataFrame:
    """Per delivery, the known markets that sent a usable file and the ones missing.

    Known markets are those with a usable file in any drop; the list is one
    row aggregated once and read as a scalar subquery (it is bounded by the
    number of markets).
    """
    market = market_code(F.col("file_name"))
    kept = classified.where(F.col("status") == KEPT).select("drop_id", market.alias("market"))
    known = kept.agg(F.sort_array(F.collect_set("market"))).scalar()
    per_drop = classified.groupBy("drop_id").agg(
        F.collect_set(F.when(F.col("status") == KEPT, market)).alias("_got"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_files"))
    return (
        all_drops.join(per_drop, "drop_id", "left")
        .select("drop_id",
                F.size(F.coalesce("_got", F.array().cast("array<string>"))).cast("long").alias("markets_received"),
                F.sort_array(F.array_except(known, F.coalesce("_got", F.array().cast("array<string>"))))
                .alias("markets_missing"),
                F.coalesce("rejected_files", F.lit(0).cast("long")).alias("rejected_files"))
    )


def rollup_overlap_check(files: DataFrame, lines: DataFrame, columns=LINE_CONTENT) -> DataFrame:
    """Roll-up lines that repeat a market-file line of the same drop, per roll-up file.

    ``files`` are the delivered CSV files directly in drop folders, ``lines``
    their lines.  Lines are compared by a digest of their content, which is all
    that is shuffled: market lines once for each drop, roll-up lines by number.
    """
    drops = files.select("file_path", "drop_id", is_rollup(F.col("file_name")).alias("_rollup"))
    times = {f.name for f in lines.schema.fields if f.dataType.typeName() == "timestamp"}
    texts = [(F.unix_micros(c) if c in times else F.col(c)).cast("string").alias(c) for c in columns]
    content = lines.select("file_path", *texts).select("file_path", row_digest(columns).alias("_line"))
    placed = content.join(F.broadcast(drops), "file_path")
    r_lines = placed.where("_rollup").groupBy("file_path", "drop_id", "_line").agg(F.count("*").alias("_n"))
    m_lines = placed.where("not _rollup").select("drop_id", "_line").distinct()
    found = r_lines.join(m_lines.withColumn("_found", F.lit(True)), ["drop_id", "_line"], "left")
    counts = found.groupBy("file_path").agg(F.sum("_n").alias("lines"), F.sum(F.when(F.col("_found"), F.col("_n"))).alias("matching_lines"))
    zero = F.lit(0).cast("long")
    return (
        drops.where("_rollup").select("file_path").join(counts, "file_path", "left")
        .select("file_path", F.coalesce("lines", zero).alias("lines"),
                F.coalesce("matching_lines", zero).alias("matching_lines"))
        .withColumn("unmatched_lines", F.col("lines") - F.col("matching_lines"))
    )


def sampled_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of kept lines.

    Each line is kept when a 64-bit hash of (seed, file, line) falls below the
    fraction, so the sample depends only on the seed and the lines, not on how
    the data is partitioned, and every line is drawn independently.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("file_path"), F.col("line_no")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return lines.where(u < F.lit(fraction)).select("file_path", "line_no", "country_code", "price_local")


def approx_distinct_pages(listings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct non-null product pages across all deliveries (HyperLogLog++) and the exact line count."""
    return listings.agg(
        F.approx_count_distinct("product_id", rsd).alias("approx_pages"),
        F.count(F.lit(1)).alias("lines"))


def locale_price_repair(lines: DataFrame) -> DataFrame:
    """Price texts that the enrichment misreads, with the amount by their own decimal and thousands marks.

    ``functions.prices.parse_marked_price`` says how those marks are read.
    """
    return (
        lines.groupBy("country_code", "price_local").agg(F.count("*").alias("lines"))
        .select("country_code", F.col("price_local").alias("raw_price_text"),
                parse_price(F.col("price_local")).alias("old_price"), parse_marked_price(F.col("price_local")).alias("new_price"), "lines")
        .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    )
