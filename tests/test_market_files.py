"""Reading CSV drop folders: alignment by name, quoting, roll-ups, rejected files and errors."""

from __future__ import annotations

import os

import pytest
from shelfwise.plans.pipeline import ingest_market_files

H = "product_name,model_number,price_local,sale_price_local,size_label"

# Made-up market files for the test: names, models and prices are invented.
FILES = {
    "Shop_US.csv": f"{H}\nRunner,A1,$100.00,,9\nRunner,A1,$100.00,,9\nRunner,A1,$100.00,,10\nN/A,A2,$50.00,,9\n",
    "Shop_GB.csv": "size_label,price_local,model_number,gender,product_name\n9,£79.00,A1,men,Runner\n",
    "Shop_FR.csv": f'{H}\n"Runner, blue",B1,62,,9\n"Say ""hi""",B2,63,,9\n"Two\nlines",B3,64,,9\n',
    "Shop_JP.csv": "product_name,country_code,model_number,price_local,size_label\nRunner,XX,A1,¥15000,9\n",
    "Shop_CA.csv": f"{H}\nRunner,A1,$100.00,,9\nWalker,C1,$80.00\n",
    "Shop_KR.csv": f"{H}\nBall,007,₩30000,,One Size\n",
    "Global_Shop.csv": f"{H}\nRunner,A1,$100.00,,9\n",
    "shop_GLOBAL.csv": f"{H}\nRunner,A1,$100.00,,9\n",
    "Shop_DE.csv": "product_name,price_local\nRunner,90\n",
    "Shop_IT.csv": f"{H}\nRunner,D1,90,,9\nRunner,D2,91,,9\nRunner,D3,92,,9,surplus\n",
    "Shop_NL.csv": "",
    "Shop_BE.csv": f"{H}\n",
    "notes.txt": "not a market file\n",
}


@pytest.fixture(scope="module")
def drops_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("delivery")
    drop = root / "drops" / "d1"
    (drop / "old").mkdir(parents=True)
    for name, text in FILES.items():
        (drop / name).write_text(text, encoding="utf-8")
    (drop / "old" / "Shop_AU.csv").write_text(f"{H}\nOld,Z9,1,,9\n", encoding="utf-8")
    return str(root)


def test_ingest_writes_stage_and_side_tables(spark, drops_root, workdir):
    out = os.path.join(workdir, "cleaned")
    stage = ingest_market_files(spark, drops_root, out, "drops/*")
    assert stage.count() == 10
    rejected = {r["file_path"].split("/")[-1]: r["reason"] for r in spark.read.parquet(out + "_rejected").collect()}
    assert rejected == {"Shop_DE.csv": "missing_column", "Shop_IT.csv": "extra_field", "Shop_NL.csv": "no_header"}
    assert spark.read.parquet(out + "_audit").count() == 12
