"""Packing, mixing, models and neighbours on invented rows and held-out documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

import corpus_pipeline
from shelfwise.llm import jobs, toxicity
from shelfwise.llm.jobs import default_tokenizer
from shelfwise.llm.language_id import fit_language_models, identify_languages
from shelfwise.llm.mixing import entropy, find_power, mix_sources, passes, tempered
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.prefix_forest import nearest_neighbours


def test_packing_round_trip(spark):
    texts = ["It's 20 WORDS, isn't it?", None, "", "Ünïcode œuvre “quoted” ﬁ İ", "a <|endoftext|> b<|endoftext|>c", "e\u0301 x\u00a0y", "long " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = pack_documents(docs, default_tokenizer(), length=64).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    joined = {i: [] for i in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.length) == (len(joined[r.doc_id]), len(r.token_ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4"))
        joined[r.doc_id] += r.token_ids
    assert joined == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_packing_keeps_words_apart_and_follows_the_tokenizer(spark, workdir):
    flips = "a"
    while len(flips) < 2048:  # doubled with a and b exchanged: words that simple hashes confuse
        flips += flips.translate(str.maketrans("ab", "ba"))
    texts = [flips, flips.translate(str.maketrans("ab", "ba")), "Hello World", "x Hello  World"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    cased = Tokenizer.from_file(default_tokenizer())
    cased.normalizer = normalizers.NFC()
    cased.save(f"{workdir}/cased.json")
    for path in default_tokenizer(), f"{workdir}/cased.json":
        tokenizer = Tokenizer.from_file(path)
        rows = pack_documents(docs, path, length=1 << 14).orderBy("doc_id", "start").collect()
        got = [[i for r in rows if r.doc_id == d for i in r.token_ids] for d in range(4)]
        assert got == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_mixing(spark):
    shares = [0.7, 0.2, 0.1]
    power = find_power(shares, max_passes=2)
    assert max(passes(shares, tempered(shares, power))) == pytest.approx(2)
    wanted = find_power(shares, target_entropy=1.0)
    assert entropy(tempered(shares, wanted)) == pytest.approx(1.0)
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 30), source, 1) for i in range(3000) for source in [rng.choice(["big"] * 8 + ["small", None])]]
    docs = spark.createDataFrame(rows + [(9999, None, "empty", 1)], "doc_id int, text string, source string, reading int")
    mix = mix_sources(docs, max_passes=1.5)
    assert mix.columns == ["doc_id", "text", "source", "reading", "mix_position", "mix_words", "mix_weight"]
    got = mix.groupBy("source").agg(F.sum("mix_words").alias("n"), F.max("mix_weight").alias("w"), F.countDistinct("doc_id").alias("docs")).collect()
    total = sum(r.n for r in got)
    assert sum(r.docs for r in got) == 3001
    assert all(abs(r.n / total - r.w) < 0.01 for r in got)
    clashing = mix_sources(docs.withColumn("mix_plan", F.lit("kept")), max_passes=1.5)
    assert {r.mix_plan for r in clashing.collect()} == {"kept"}
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixing_weighs_texts_without_spaces(spark):
    docs = spark.createDataFrame([(i, "word " * 30 if i % 2 else "文字" * 25, "ab"[i % 2]) for i in range(400)],
                                 "doc_id int, text string, source string")  # 150 bytes each
    weights = {r.source: r.mix_weight for r in mix_sources(docs).collect()}
    assert weights == pytest.approx({"a": 0.5, "b": 0.5})


def test_languages_on_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    got = jobs.document_languages(spark, tables).where("held_out").join(known, "doc_id")
    right, total, kept = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.avg((~F.col("rejected")).cast("int"))).first()
    assert total > 200 and right > 0.98 and kept > 0.98


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20)],
                                 "doc_id int, text string, lang string")
    models = fit_language_models(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "und der"), (5, "THE DOG")], "doc_id int, text string")
    got = {r.doc_id: r for r in identify_languages(odd, models).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "de", "en"]
    assert [got[i].rejected for i in range(1, 4)] == [True] * 3 and all(0 <= r.score <= 1 for r in got.values())


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12", None), (3, None, "en")], "doc_id int, text string, lang string")
    for rows in docs, docs.limit(0):
        got = identify_languages(rows, fit_language_models(rows)).collect()
        assert [(r.lang_pred, r.score, r.rejected) for r in got] == [("und", 0, False), ("und", 0, True), ("und", 0, True)][:len(got)]
        assert len(got) == rows.count()


def test_toxicity_without_enough_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id int, toxic int")
    for given, score in (labels, 0.5), (labels.where("toxic = 0"), 0.0), (labels.limit(0), 0.0):
        got = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, given)).collect()
        assert [tuple(r) for r in got] == [(1, score, int(score >= 0.3)), (2, score, int(score >= 0.3))]


def test_toxicity_features_of_readers_far_from_marker_words():
    lexicon = toxicity.Lexicon(np.array([toxicity.hash_word("nasty")], np.uint64), np.ones((1, toxicity.FOLDS + 1)))
    made = toxicity.text_features(pa.array(["nasty a b c d e f g h you", None, "", "you", "nasty"]), lexicon, np.full(5, toxicity.FOLDS))
    assert all(values.dtype == float for values in made.values())
    assert made["near_reader"].tolist() == [0] * 5 and made["evidence"].tolist() == [1, 0, 0, 0, 1]


def test_toxicity_on_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    got = jobs.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").where("toxic is not null").toPandas()
    hits = ((got.predicted == 1) & (got.toxic == 1)).sum()
    assert hits / (got.toxic == 1).sum() > 0.85 and hits / (got.predicted == 1).sum() > 0.9
    assert got.score.between(0, 1).all()


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (5005, [None] + [1.0] * 15)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id int, embedding array<double>")
    got = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in own.vec_id.values
        assert np.allclose(own.score, scores[own.vec_id])
        scores[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(1500), -scores.round(9)))[:10]))
    assert got.query_id.nunique() == 75 and hits / 750 >= 0.9
    assert nearest_neighbours(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_neighbours_among_several_shards(spark):
    """More vectors than a task holds are searched with the same effort as few."""
    vectors = np.random.default_rng(12).normal(size=(24_000, 16)).astype(np.float32).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    got = nearest_neighbours(rows, F.col("vec_id") % 200 == 0, k=10).toPandas().groupby("query_id").vec_id.agg(set)
    hits = sum(len(own & set(np.argsort(-(vectors @ vectors[q]) + np.where(np.arange(24_000) == q, np.inf, 0))[:10])) for q, own in got.items())
    assert len(got) == 120 and hits / 1200 >= 0.9


def test_exact_stage_keeps_different_texts(spark):
    rows = [(1, "a b", "x"), (2, "a  b", "y"), (2, "other", "y"), (None, "alone", None), (None, "also alone", None),
            (None, "a b", None), (3, "twice", "x"), (3, "twice", "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row_key string")  # a column named like one of the stage's own
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (0, 2, 3, 4, 6, 8)], key=str)


def test_near_stage_judges_texts_that_share_an_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (2, text + " more"), (2, "another text under the same id"), (None, text + " again"), (None, "alone"),
            (None, text.replace("word", "term")), (None, text.replace("word", "term") + " more"), (3, None), (10, text + " x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = [tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(kept) == 5 and set(kept) > {rows[0], rows[2], rows[4], rows[7]}
    assert len({rows[5], rows[6]} & set(kept)) == 1


def test_mixed_sources_are_written_in_the_order_of_the_mix(spark, workdir):
    rows = [(i, f"text {i}", "small" if i < 200 else "big") for i in range(2000)]  # source after source
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    places = {}
    for at, doc in enumerate(ids):
        places.setdefault(doc, []).append(at)
    again = [at for at in places.values() if len(at) > 1]
    assert len(places) == 2000 and len(again) > 50
    assert sum(b - a < 20 for a, b in again) < len(again) / 10
    small = [sum(doc < 200 for doc in ids[i:i + 500]) for i in range(0, 2000, 500)]
    assert min(small) > 30 and max(small) < 120


def test_pipeline_drops_copies_only(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    packed = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    groups = jobs.near_duplicate_groups(spark, tables).collect()
    alone = {r.doc_id for r in groups if r.doc_id == r.component_id}
    assert len(alone - kept) <= 0.03 * len(alone)  # texts without letters or in no known language
    assert not kept - alone
