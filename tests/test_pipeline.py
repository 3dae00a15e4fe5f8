"""The staged pipeline on small delivered folders: full run, resume, incremental ingest, export."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shelfwise.operators.enrichment import enrich_catalogue
from shelfwise.plans import pipeline

H = "product_name,model_number,price_local,sale_price_local,size_label"

# Made-up deliveries for the test: names, models and prices are invented.
DROP_1 = {
    "Shop_US.csv": f"{H}\nRunner,A,$100.00,$70.00,9\nRunner,A,$100.00,$70.00,10\nCourt,B,$50.00,$20.00,9\n",
    "Shop_GB.csv": f"{H}\nRunner,A,£79.00,,9\nCourt,B,£39.50,£79.00,9\n",
    "Shop_MX.csv": f"{H}\nRunner,A,$2000,$1500,9\n",
}
DROP_2 = {
    "Shop_US.csv": f"{H}\nRunner,A,$100.00,$60.00,9\nTrail,C,$120.00,,9\n",
    "Shop_FR.csv": f"{H}\nRunner,A,138 €,,9\nTrail,D,ask,46,9\n",
    "Shop_DE.csv": "product_name,price_local\nRunner,90\n",
}


def _write(root, drop, files):
    folder = os.path.join(root, "drops", drop)
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


@pytest.fixture()
def delivered(tmp_path):
    root = str(tmp_path / "in")
    _write(root, "d1", DROP_1)
    _write(root, "d2", DROP_2)
    return root


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("US", 1.0), ("GB", 0.79), ("FR", 0.92)],
                                 "country_code string, exchange_rate_to_usd double")


def _outputs(spark, work):
    layout = pipeline.StageLayout(work)
    served = [tuple(r) for r in spark.table(pipeline.SERVING_TABLE).select("country_code", "model_number").collect()]
    paths = [layout.cleaned, layout.processed, *map(layout.report, pipeline.REPORTS)]
    return [sorted(map(str, spark.read.parquet(p).select(*sorted(spark.read.parquet(p).columns)).collect())) for p in paths] + [sorted(served)]


@pytest.mark.parametrize("stopped_after", ["nothing", "cleaning", "enrichment"])
def test_resume_in_a_used_folder_equals_a_fresh_run(spark, rates, tmp_path, stopped_after):
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    _write(root, "d1", DROP_1)
    pipeline.run_all_stages(spark, root, rates, work, drops="drops/*")
    _write(root, "d2", DROP_2)
    layout = pipeline.StageLayout(work)
    if stopped_after != "nothing":
        pipeline.ingest_market_files(spark, root, layout.cleaned, "drops/*")
    if stopped_after == "enrichment":
        pipeline.enrich_stage(spark, layout.cleaned, rates, layout.processed)
    spark.sql(f"DROP TABLE {pipeline.SERVING_TABLE}")  # as in a new session without a lasting catalog
    pipeline.resume_after_stop(spark, root, rates, work, drops="drops/*")
    got = _outputs(spark, work)
    pipeline.run_all_stages(spark, root, rates, str(tmp_path / "fresh"), drops="drops/*")
    assert got == _outputs(spark, str(tmp_path / "fresh"))


def test_publish_prunes_partitions_and_pushes_model_filter(spark, delivered, rates, tmp_path):
    work = str(tmp_path / "work")
    pipeline.run_all_stages(spark, delivered, rates, work, drops="drops/*")
    processed = pipeline.read_processed(spark, pipeline.StageLayout(work).processed)
    counts = pipeline.publish_catalogue(spark, processed, str(tmp_path / "serving"), table="served_test")
    assert [tuple(r) for r in counts.collect()] == [("FR", 2), ("GB", 2), ("MX", 1), ("US", 5)]
    plan = spark.table("served_test").where(F.col("country_code") == "US").where(
        F.col("model_number") == "A")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country_code" in plan and "EqualTo(model_number,A)" in plan
    lookup = pipeline.model_lookup(spark, "served_test", "A")
    assert lookup.count() == processed.where(F.col("model_number") == "A").count()
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # one split for each file read
    try:
        read, every = (df.select("model_number").rdd.getNumPartitions() for df in (
            spark.table("served_test").where("model_number = 'A'"), spark.table("served_test")))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert read <= 4 < every  # one bucket file for each market at most
    assert pipeline.model_lookup(spark, "served_test").count() == lookup.count()


def test_stages_take_dealt_rows_as_they_lie(spark, delivered, rates, tmp_path):
    cleaned = str(tmp_path / "cleaned")
    pipeline.ingest_market_files(spark, delivered, cleaned, "drops/*", model_buckets=4)
    plain = pipeline.enrich_stage(spark, cleaned, rates, str(tmp_path / "plain"))
    dealt = pipeline.enrich_stage(spark, cleaned, rates, str(tmp_path / "dealt"), dealt=True)
    assert dealt.columns == plain.columns
    assert sorted(map(str, dealt.collect())) == sorted(map(str, plain.collect()))
