"""Repeated rows are told apart by all their columns, whichever of them a report asks for."""

from __future__ import annotations

from shelfwise.operators.cleaning import clean_catalogue, ingest_audit
from shelfwise.schema import FEED_COLUMNS

CORE = ("country_code", "model_number", "size_label")


def _delivered(spark, lines):
    """Two usable files of one market; ``lines`` are (file, values of some columns)."""
    files = spark.createDataFrame(
        [(f"drops/{d}/Shop_US.csv", "Shop_US.csv", d, None, "kept") for d in (1, 2)],
        "file_path string, file_name string, drop_id long, received_at timestamp, status string")
    usual = {"product_name": "Runner", "model_number": "A", "price_local": "$9"}
    rows = [(f"drops/{d}/Shop_US.csv", *[(usual | given).get(c) for c in FEED_COLUMNS]) for d, given in lines]
    return spark.createDataFrame(rows, "file_path string, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)), files


def test_core_columns_keep_one_row_for_each_distinct_row(spark):
    lines, files = _delivered(spark, [
        (1, {"description": "blue"}), (2, {"description": "blue"}), (2, {"description": "red"}),
        (1, {"color": "x"}), (1, {"category": "x"}),  # the same texts in a row, but in other columns
        (1, {"color": "-1:x"}), (1, {"model_number": "B"}), (2, {"model_number": None})])
    whole = clean_catalogue(lines, files)
    core = clean_catalogue(lines, files, CORE)
    assert whole.count() == 6
    assert sorted(map(tuple, core.collect()), key=repr) == sorted(map(tuple, whole.select(*CORE).collect()), key=repr)


def test_core_columns_shuffle_no_long_texts(spark, capsys):
    lines, files = _delivered(spark, [(1, {"description": "blue"})])
    clean_catalogue(lines, files, CORE).explain("formatted")
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part.split("\n")[0] and "Input" in part and "_row" in part]
    assert exchanges and not any("description" in part for part in exchanges)


def test_audit_counts_distinct_rows_of_each_file(spark):
    lines, files = _delivered(spark, [(1, {"color": "x"}), (1, {"color": "x"}), (1, {"category": "x"}), (2, {"color": "x"}), (2, {"price_local": None})])
    assert {r.file_path: r.rows_kept for r in ingest_audit(lines, files).collect()} == {"drops/1/Shop_US.csv": 2, "drops/2/Shop_US.csv": 1}


def test_whole_rows_are_dealt_once_by_market_and_model(spark, capsys):
    lines, files = _delivered(spark, [(1, {"description": "blue"}), (2, {"description": "blue"})])
    rows = clean_catalogue(lines, files)
    rows.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line and "file_path" not in line]
    assert len(dealt) == 1 and "gtin" not in dealt[0]
    assert rows.count() == 1
