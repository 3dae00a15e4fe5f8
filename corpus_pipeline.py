"""From raw documents to training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on,
with their columns; the last returns the packed sequences.  Stages are written
and read again, so that a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, language_id, mixing, ngram_jaccard, packing
from shelfwise.llm.jobs import default_tokenizer
from shelfwise.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every labelled language."""
    return language_id.keep_known_languages(docs, language_id.fit_language_models(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each text, and one row where rows repeat both.

    Different texts all stay, also where they share a doc_id or have none.
    """
    row_key = lambda sha256: F.concat_ws(":", F.col("doc_id").cast("string"), sha256).alias("row_key")
    dropped = exact_dedup.exact_duplicates(docs).where("not kept").select(row_key(F.col("text_sha256"))).distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key(exact_dedup.text_sha256(F.col("text"))))
    return rows.join(dropped, "row_key", "left_anti").dropDuplicates(["row_key"]).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts that share a doc_id
    or have none are judged each on its own.  Rows with a doc_id are kept first.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    rows = docs.select(F.struct("*").alias("row"), "text", key.alias("row_key"))
    groups = ngram_jaccard.ngram_components(rows, "row_key")
    dropped = groups.where(F.col("row_key") != F.col("component_id")).select(F.to_json("row_key").alias("dropped")).distinct()
    return rows.join(dropped, F.to_json("row_key") == F.col("dropped"), "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read small sources up to half as often again; every document stays.

    Written in the order of the mix, as packing takes documents as they stand: so
    sources alternate, and a document's readings lie apart.
    """
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("row")))
    # Documents without an id share a place, so their texts tell them apart.
    return mixed.orderBy("mix_position", F.xxhash64("text")).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the token ids of all documents into sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_documents),
    ("source_mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
