"""The staged catalogue pipeline: CSV drop folders to published table and reports.

Stages hand over through Parquet written under a work folder:

``cleaned``     deduplicated rows of the usable market files, every field text
``processed``   parsed prices and derived columns, partitioned by market
``serving``     the published table, partitioned by market and sorted by model
``reports/*``   one folder per report

Each stage is committed whole (see ``sources.stages``), so a stopped run can
be resumed: completed stages are kept, a partly written stage is rebuilt, and
a stage whose input is missing stops with a clear error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfwise.operators.cleaning import KEPT, classify_files, clean_catalogue, ingest_audit, model_bucket, rejected_files
from shelfwise.operators.enrichment import enrich_catalogue
from shelfwise.plans import assortment, pricing, promotions
from shelfwise.schema import MARKET_PREFIX, PROCESSED_COLUMNS
from shelfwise.sources.jdbc import DEFAULT_BATCH_SIZE, create_index, quote, read_jdbc, write_jdbc
from shelfwise.sources.market_files import NoUsableFilesError, read_market_files
from shelfwise.sources.stages import read_stage, stage_complete, write_stage

SERVING_TABLE = "global_catalogue"
MODEL_BUCKETS = 16


@dataclass(frozen=True)
class StageLayout:
    """Where each stage of a run lives below a work folder."""

    root: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def audit(self) -> str:
        return f"{self.root}/cleaned_audit"

    @property
    def rejected(self) -> str:
        return f"{self.root}/cleaned_rejected"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


def _files_id(files: DataFrame) -> str:
    """An id of a set of files that changes when a file is added, removed or written anew.

    ``files`` is a ``binaryFile`` scan; only the listing is read, not the contents.
    """
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(one)).first()
    return f"{count}:{total}"


def _stage_id(spark: SparkSession, path: str) -> str:
    return _files_id(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))


def _delivery_id(spark: SparkSession, drops_root: str, drops: str) -> str:
    try:
        return _files_id(spark.read.format("binaryFile").load(f"{drops_root.rstrip('/')}/{drops}/*.csv"))
    except AnalysisException:  # no file at all
        return ""


def _record_source(spark: SparkSession, path: str, source: str) -> None:
    """Notes beside a complete stage which input it was built from."""
    write_stage(spark.createDataFrame([(source,)], "source string"), f"{path}_source")


def ingest_market_files(spark: SparkSession, drops_root: str, cleaned_path: str, drops: str = "*",
                        model_buckets: int | None = None) -> DataFrame:
    """Reads the drop folders, cleans the rows and writes the cleaned stage.

    Next to the stage it writes ``<stage>_audit`` (every listed file with its
    status and kept rows) and ``<stage>_rejected`` (files rejected whole and
    why).  With no usable file it raises ``NoUsableFilesError`` and writes
    nothing.  Returns the cleaned stage as read back.  With ``model_buckets`` the
    stage lies by market and model bucket, as later stages store it.
    """
    delivered = _delivery_id(spark, drops_root, drops)
    files, lines = read_market_files(spark, drops_root, drops)
    classified = classify_files(files).persist()
    try:
        if classified.where(F.col("status") == KEPT).limit(1).count() == 0:
            raise NoUsableFilesError(f"no usable market file in {drops_root}/{drops}")
        write_stage(clean_catalogue(lines, classified, model_buckets=model_buckets), cleaned_path)
        write_stage(ingest_audit(lines, classified), f"{cleaned_path}_audit")
        write_stage(rejected_files(classified), f"{cleaned_path}_rejected")
        _record_source(spark, cleaned_path, delivered)
    finally:
        classified.unpersist()
    return read_stage(spark, cleaned_path)


def enrich_stage(spark: SparkSession, cleaned_path: str, rates: DataFrame, processed_path: str,
                 prefix: str = MARKET_PREFIX, dealt: bool = False) -> DataFrame:
    """Writes the processed stage from the cleaned one, partitioned by market.

    ``dealt`` says that the cleaned stage lies by market and model bucket, so that its rows need no shuffle.
    """
    write_processed(enrich_catalogue(read_stage(spark, cleaned_path), rates, prefix), processed_path, dealt)
    return read_processed(spark, processed_path)


def write_processed(processed: DataFrame, path: str, dealt: bool = False) -> None:
    """Writes processed rows by market; tasks take ranges of (market, model), so many write a large market.

    Rows that are ``dealt`` by market and model bucket are only sorted where they lie.
    """
    order = ["country_code", "model_number"]
    if dealt:
        write_stage(processed.sortWithinPartitions(*order), path, partition_by=order[:1])
    else:
        write_stage(processed, path, partition_by=order[:1], cluster_by=order)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """A processed or serving stage with the core columns first, as enrichment produced them."""
    df = read_stage(spark, path, text_partitions=("country_code",))
    return df.select(*PROCESSED_COLUMNS, *[c for c in df.columns if c not in PROCESSED_COLUMNS])


def write_serving_table(spark: SparkSession, processed: DataFrame, serving_path: str,
                        table: str = SERVING_TABLE, model_buckets: int = MODEL_BUCKETS, dealt: bool = False) -> None:
    """Replaces the serving table: partitioned by market, bucketed and sorted by model.

    The rows are hash-partitioned on (market, model bucket) before the write,
    so a market holding a large share of the rows is spread over
    ``model_buckets`` tasks and each market folder holds one file per bucket,
    sorted by model; choose ``model_buckets`` so that the largest market
    divided by it fits one task.  The table is registered in the session catalog under
    ``table`` with its data at ``serving_path`` (an external table).  An
    equality filter on the model reads only the bucket that can hold it; other
    scans are split by file size as usual.  ``dealt`` says that the rows lie by
    market and bucket already (see ``clean_catalogue``), so that they are not shuffled again.
    """
    if spark.catalog.tableExists(table) and any(
            t.name == table and t.isTemporary for t in spark.catalog.listTables()):
        spark.catalog.dropTempView(table)
    # Spark's bucket of a row is pmod(murmur3(model), buckets); hashing on (market,
    # bucket) sends each (market, bucket) pair to one task, so each pair is one
    # file, and a large market is spread over ``model_buckets`` tasks.
    rows = processed if dealt else processed.repartition(F.col("country_code"), model_bucket(model_buckets))
    (rows.write.mode("overwrite").partitionBy("country_code")
     .bucketBy(model_buckets, "model_number").sortBy("model_number")
     .option("path", serving_path).saveAsTable(table))


def publish_catalogue(spark: SparkSession, processed: DataFrame, serving_path: str,
                      table: str = SERVING_TABLE, check_markets: int = 5, model_buckets: int = MODEL_BUCKETS,
                      dealt: bool = False) -> DataFrame:
    """Publishes the processed rows as the serving table and runs the load check.

    A market filter reads one market folder, a model filter one bucket file
    per market (see ``write_serving_table``).  Returns the row counts of the
    ``check_markets`` smallest markets, read from the published table.
    """
    write_serving_table(spark, processed, serving_path, table, model_buckets, dealt)
    return assortment.market_row_counts(spark.table(table), check_markets)


def model_lookup(spark: SparkSession, table: str = SERVING_TABLE, model: str | None = None) -> DataFrame:
    """Every row of one model in every market, from the published table.

    The default model (the one with the most price points) is looked up first,
    so that the lookup itself is an equality filter on a literal: it prunes the
    model buckets and skips row groups by their statistics.
    """
    served = spark.table(table)
    if model is None:
        top = pricing.most_priced_model(served).first()
        model = top[0] if top else None
    rows = served.where(F.col("model_number") == F.lit(model)) if model is not None else served.limit(0)
    return rows.select("country_code", "model_number", "size_label", "is_on_sale", "discount_percent",
                       "price_usd", "current_price_usd")


def export_catalogue_jdbc(spark: SparkSession, processed: DataFrame, url: str, table: str = SERVING_TABLE,
                          batch_size: int = DEFAULT_BATCH_SIZE, max_connections: int | None = None,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Loads the processed rows into a database table, indexes it and reads market counts back.

    Market and model are stored as bounded text so that they can be indexed.
    """
    write_jdbc(processed, url, table, batch_size, {"country_code": 64, "model_number": 256},
               max_connections, properties)
    create_index(spark, url, table, f"{table}_market_idx", "country_code", properties)
    create_index(spark, url, table, f"{table}_model_idx", "model_number", properties)
    query = (f"SELECT {quote('country_code')} AS country_code, COUNT(*) AS total_rows "
             f"FROM {table} GROUP BY {quote('country_code')}")
    counts = read_jdbc(spark, url, query, properties=properties)
    return counts.select(F.col("country_code").cast("string").alias("country_code"),
                         F.col("total_rows").cast("long").alias("total_rows"))


# The reports that a full run writes, with their default arguments.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "market_price_level": pricing.market_price_level,
    "price_gaps": pricing.price_gaps,
    "model_prices": pricing.model_prices,
    "price_segments": pricing.price_segments,
    "sale_breadth": promotions.sale_breadth,
    "markdown_depth": promotions.markdown_depth,
    "top_markdowns": promotions.top_markdowns,
    "assortment_size": assortment.assortment_size,
    "market_exclusives": assortment.market_exclusives,
    "assortment_overlap": assortment.assortment_overlap,
    "market_row_counts": assortment.market_row_counts,
    "overlap_share": assortment.overlap_share,
}


def _registered_at(spark: SparkSession, table: str, path: str) -> bool:
    """Whether the session catalog has ``table`` with its data at ``path``."""
    if not spark.catalog.tableExists(table):
        return False
    known = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()
    return known is not None and urlparse(known.data_type).path.rstrip("/") == urlparse(path).path.rstrip("/")


def run_all_stages(spark: SparkSession, drops_root: str, rates: DataFrame, work_root: str,
                   resume: bool = False, drops: str = "*", model_buckets: int = MODEL_BUCKETS) -> DataFrame:
    """Runs cleaning, enrichment, publishing and every report, each writing its output.

    Each stage records which input it was built from, once it is complete.
    With ``resume`` a stage is kept only if it is complete and its input is
    still the recorded one; anything else is rebuilt, and with it all stages
    after it.  The rate table counts as input of the processed stage.  Returns
    the market price levels read back from their written report, ordered as
    the report orders them.
    """
    layout = StageLayout(work_root.rstrip("/"))

    def stage(path: str, source: str, build: Callable[[], object], usable: bool = True) -> str:
        """Builds the stage unless it stands for ``source`` already; returns its id."""
        record = f"{path}_source"
        if not (resume and usable and stage_complete(spark, path) and stage_complete(spark, record)
                and [r[0] for r in read_stage(spark, record).collect()] == [source]):
            build()
            _record_source(spark, path, source)
        return _stage_id(spark, path)

    delivered = _delivery_id(spark, drops_root, drops)
    given = rates.agg(F.sum(F.xxhash64(*rates.columns).cast("decimal(38,0)"))).first()[0]
    cleaned = stage(layout.cleaned, delivered, lambda: ingest_market_files(spark, drops_root, layout.cleaned, drops, model_buckets),
                    stage_complete(spark, layout.audit) and stage_complete(spark, layout.rejected))
    # Rows are dealt by market and model bucket once; all later stages take them as they lie.
    processed = stage(layout.processed, f"{cleaned} {given}",
                      lambda: enrich_stage(spark, layout.cleaned, rates, layout.processed, dealt=True))
    serving = stage(layout.serving, f"{processed} {model_buckets}",
                    lambda: write_serving_table(spark, read_processed(spark, layout.processed), layout.serving,
                                                model_buckets=model_buckets, dealt=True),
                    _registered_at(spark, SERVING_TABLE, layout.serving))
    served = read_processed(spark, layout.serving)
    for name, report in REPORTS.items():
        stage(layout.report(name), serving, lambda: write_stage(report(served), layout.report(name)))
    levels = read_stage(spark, layout.report("market_price_level"))
    return levels.orderBy(F.desc("avg_price_usd"), "country_code")


def resume_after_stop(spark: SparkSession, drops_root: str, rates: DataFrame, work_root: str,
                      drops: str = "*") -> DataFrame:
    """Finishes a stopped run, redoing only unfinished stages; returns the processed catalogue."""
    run_all_stages(spark, drops_root, rates, work_root, resume=True, drops=drops)
    return read_processed(spark, StageLayout(work_root.rstrip("/")).processed).select(*PROCESSED_COLUMNS)
