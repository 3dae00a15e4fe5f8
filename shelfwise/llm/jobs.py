"""Corpus jobs over a folder of tables (documents, pages, labels and embeddings, each ``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (collocations, exact_dedup, language_id, license_scan, mixing, ngram_jaccard, packing, prefix_forest, secret_scan,
                           token_counts, toxicity, url_rules)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of the documents, fixed by their id, that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by five-word shingles at a Jaccard similarity of 0.75 or more."""
    return ngram_jaccard.ngram_components(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by models learnt from the labelled documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    models = language_id.fit_language_models(docs.where(~_held_out()))
    found = language_id.identify_languages(docs, models)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be used for training text, and the site rule that says so."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return prefix_forest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer(), with_ids=False)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of every document in a mix that flattens the sources' shares."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "reading", "mix_position", "mix_words", "mix_weight")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_digest(license_scan.scan_licenses(_table(spark, tables_dir, "documents")))


def secret_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, also in encoded parts."""
    return secret_scan.secret_digest(secret_scan.scan_secrets(_table(spark, tables_dir, "documents")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words attract each other most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has for a byte-level tokenizer, and whether that exceeds 1024."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
