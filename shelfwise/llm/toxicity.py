"""Score texts for toxicity with boosted trees over a few dense features.

Which words mark toxic texts is learnt from labelled documents, for whatever
languages they are in.  The trees see how dense such words are, whether they stand
near words that address the reader, and how the text is written: capitals,
exclamation marks, punctuation and disguised words.  Isotonic regression turns the
trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import ALPHANUMERIC, find_words, hash_word, text_chunks
from shelfwise.session import ensure_checkpoint_dir

FOLDS = 5
FEATURES = ["evidence", "strongest", "distinct", "density", "near_reader", "capitals", "exclamations", "punctuation", "disguised", "size"]
# Words that address the reader, in the languages served.
READER_WORDS = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre ti tus usted ustedes vos"
NEAR = 5


@dataclass
class Lexicon:
    """Marker words by hash, with their weights: column FOLDS for use, the others each without one fold's texts."""

    hashes: np.ndarray
    weights: np.ndarray


def _share(data: np.ndarray, members: bytes, ends: np.ndarray) -> np.ndarray:
    """Number of bytes of each text that are in ``members``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    counts = np.append(0, np.cumsum(table[data], dtype=np.int64))
    return np.diff(counts[ends])


def text_features(texts: pa.Array, lexicon: Lexicon, folds: np.ndarray) -> dict[str, np.ndarray]:
    """The features of each text; ``folds`` says which column of weights each text uses."""
    words = find_words(texts, ALPHANUMERIC)
    n = len(texts)
    counts = np.diff(words.at)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(lengths))
    data = np.frombuffer(words.data, np.uint8)
    out = {name: np.zeros(n) for name in FEATURES}
    per_word, per_byte = 1 / np.maximum(counts, 1), 1 / np.maximum(lengths, 1)

    at = np.minimum(np.searchsorted(lexicon.hashes, words.hashes), max(len(lexicon.hashes) - 1, 0))
    hits = np.flatnonzero(lexicon.hashes[at] == words.hashes) if len(lexicon.hashes) else np.zeros(0, np.int64)
    text = np.searchsorted(words.at, hits, side="right") - 1
    weight = lexicon.weights[at[hits], folds[text]] if len(hits) else np.zeros(0)
    hits, text, weight = hits[weight > 0], text[weight > 0], weight[weight > 0]
    if len(hits):
        _, once = np.unique(text * len(lexicon.hashes) + at[hits], return_index=True)
        out["evidence"] = np.bincount(text[once], weight[once], n)
        out["distinct"] = np.bincount(text[once], minlength=n).astype(float)
        out["density"] = np.bincount(text, weight, n) * per_word
        np.maximum.at(out["strongest"], text, weight)
        # The words that address the reader before and after each hit, if the text has them.
        reader = np.concatenate([[-NEAR - 1], np.flatnonzero(np.isin(words.hashes, _reader_hashes())), [len(words.hashes) + NEAR]])
        after = np.searchsorted(reader, hits)
        near = ((reader[after] - hits <= NEAR) & (reader[after] < words.at[text + 1])
                | (hits - reader[after - 1] <= NEAR) & (reader[after - 1] >= words.at[text]))
        out["near_reader"] = np.bincount(text[near], weight[near], n).astype(float)  # whole numbers where none is near
    out["capitals"] = _share(data, bytes(range(65, 91)), ends) * per_byte
    out["exclamations"] = _share(data, b"!", ends) * per_byte
    out["punctuation"] = _share(data, bytes(c for c in range(33, 127) if not chr(c).isalnum()), ends) * per_byte
    # A sign or digit between two letters, as in "id!ot" or "m0ron".
    kind = np.zeros(256, np.int8)
    kind[[*range(65, 91), *range(97, 123)]] = 1
    kind[np.frombuffer(b"013457@$!*#", np.uint8)] = 2
    kinds = kind[data]
    inner = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        inner[2:-1] = (kinds[:-2] == 1) & (kinds[1:-1] == 2) & (kinds[2:] == 1)
    inner = np.cumsum(inner)
    out["disguised"] = (inner[ends[1:]] - inner[ends[:-1]]) * per_word
    out["size"] = np.log1p(counts)
    return out


def _reader_hashes() -> np.ndarray:
    return np.array([hash_word(w) for w in READER_WORDS.split()], np.uint64)


def _fold(id_col: str):
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(FOLDS)).cast("int")


def _with_features(rows: DataFrame, lexicon: Lexicon, keep: dict[str, str]) -> DataFrame:
    """Feature columns for rows with text and fold; ``keep`` names and types columns to carry along."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            made = text_features(batch.column("text"), lexicon, batch.column("fold").to_numpy())
            yield pa.record_batch([*(batch.column(c) for c in keep), *(pa.array(made[f], pa.float64()) for f in FEATURES)], names=[*keep, *FEATURES])

    return rows.mapInArrow(work, ", ".join([*(f"{c} {t}" for c, t in keep.items()), *(f"{f} double" for f in FEATURES)]))


def learn_lexicon(rows: DataFrame, least: int = 3, most: int = 5000) -> Lexicon:
    """Words that toxic texts hold far more often than others, from rows with text, toxic and fold.

    A word's weight is the log ratio of its smoothed document frequencies.
    Words in fewer than ``least`` toxic texts are left out; of the others the
    ``most`` telling ones stay.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            group = batch.column("fold").to_numpy() * 2 + batch.column("toxic").to_numpy()
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.at))
            order = np.lexsort((words.hashes, text))
            text, hashes = text[order], words.hashes[order]
            new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
            hashes, part = hashes[new], group[text[new]]
            order = np.lexsort((part, hashes))
            hashes, part = hashes[order], part[order]
            first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (part[1:] != part[:-1]))[:len(hashes)])
            yield pa.record_batch([pa.array(hashes[first].view(np.int64)), pa.array(part[first].astype(np.int32)),
                                   pa.array(np.diff(np.append(first, len(hashes))))], names=["word", "part", "n"])

    sizes = {(r.fold, r.toxic): r["count"] for r in rows.groupBy("fold", "toxic").count().collect()}
    parts = [F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)).alias(f"p{k}") for k in range(2 * FOLDS)]
    total = [sum(sizes.get((f, t), 0) for f in range(FOLDS)) for t in (0, 1)]
    toxic = sum((F.col(f"p{2 * f + 1}") for f in range(FOLDS)), F.lit(0))
    clean = sum((F.col(f"p{2 * f}") for f in range(FOLDS)), F.lit(0))
    telling = F.log(((toxic + 0.1) / (total[1] + 1)) / ((clean + 0.5) / (total[0] + 1)))
    # A telling word also has to be frequent enough for its ratio not to be chance.
    surprise = toxic * telling
    found = (rows.select("text", "toxic", "fold").mapInArrow(spread, "word long, part int, n long").groupBy("word").agg(*parts)
             .where((toxic >= least) & (telling > 1.5)).orderBy(F.desc(surprise), "word").limit(most).toPandas())
    by_part = found[[f"p{k}" for k in range(2 * FOLDS)]].to_numpy(float).reshape(-1, FOLDS, 2)
    weights = np.zeros((len(found), FOLDS + 1))
    for fold in range(FOLDS + 1):
        rest = [f for f in range(FOLDS) if f != fold]
        with_, without = by_part[:, rest, 1].sum(1), by_part[:, rest, 0].sum(1)
        n = [sum(sizes.get((f, t), 0) for f in rest) for t in (0, 1)]
        ratio = np.log(((with_ + 0.1) / (n[1] + 1)) / ((without + 0.5) / (n[0] + 1)))
        weights[:, fold] = np.where((with_ >= least - 1) & (ratio > 1.5), ratio, 0)
    order = np.argsort(found["word"].to_numpy(np.int64).view(np.uint64))
    return Lexicon(found["word"].to_numpy(np.int64).view(np.uint64)[order], weights[order])


@dataclass
class ToxicityModel:
    usual: float  # share of toxic labels; every text's score if there is too little to learn from
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 sample: int = 24_000) -> ToxicityModel:
    """Fit on about ``sample`` rows of ``labels`` (``id_col`` and ``label_col``), chosen by a hash of their id.

    Null labels are left out; null texts count as empty.  Each text's features
    come from marker words learnt without its own fold, and one fold calibrates
    trees fitted on the others.  The sampled labels are broadcast, so only the
    texts they name are read further and none is shuffled.  Where the sample
    lacks toxic or other texts, or texts to calibrate on, the model gives every
    text the share of toxic labels, 0 without labels.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("is_toxic"))
    counts = {r[0]: r[1] for r in known.groupBy("is_toxic").count().collect()}
    usual = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len(counts) < 2:
        return ToxicityModel(usual)
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(12)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = F.broadcast(known.where(draw < min(1.0, sample / sum(counts.values()))))
    rows = docs.select(id_col, text_col).join(chosen, id_col).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col("is_toxic").alias("toxic"), _fold(id_col).alias("fold"))
    lexicon = learn_lexicon(rows)
    table = _with_features(rows, lexicon, {"toxic": "int", "fold": "int"}).repartition(2).checkpoint()
    held = {(r.fits, r.toxic) for r in table.select((F.col("fold") > 0).alias("fits"), "toxic").distinct().collect()}
    if not held >= {(True, 0), (True, 1)} or all(fits for fits, _ in held):
        return ToxicityModel(usual)
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    trees = GBTClassifier(labelCol="toxic", maxIter=30, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=3).fit(table.where("fold > 0"))
    checked = trees.transform(table.where("fold = 0")).select(vector_to_array("probability")[1].alias("raw"), F.col("toxic").cast("double"))
    return ToxicityModel(usual, lexicon, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(checked))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """Returns ``id_col``, score (0 to 1) and predicted (1 from ``threshold`` on), one row per input row.

    Null and empty texts are scored like any text without words.  Other columns
    are ignored.
    """
    if model.trees is None:
        return docs.select(id_col, F.lit(model.usual).alias("score"), F.lit(int(model.usual >= threshold)).alias("predicted"))
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(FOLDS).alias("fold"))
    table = _with_features(rows, model.lexicon, {"doc": rows.schema["doc"].dataType.simpleString()})
    table = model.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table))
    table = model.calibration.transform(table.select("doc", vector_to_array("probability")[1].alias("raw")))
    # Calibration has steps; a little of the trees' own output keeps the order within a step.
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.9 * F.col("score") + 0.1 * F.col("raw")))
    return table.select(F.col("doc").alias(id_col), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
