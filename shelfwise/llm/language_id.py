"""Tell the language of texts by character models.

Every language gets an interpolated Kneser-Ney model of character n-grams.  The
models share sorted arrays of n-gram hashes, with one column of log-probabilities
per language, so a text looks each of its n-grams up once.  The language with the
lowest cross-entropy per character wins.  Texts that even their best model finds
far stranger than the texts it was calibrated on are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import text_chunks

ORDER = 4
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
UNKNOWN = "und"
LEAST_EXCESS = 6.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with one 0 between words, and where each text begins.

    Each text stands behind ORDER - 1 zeros, so that its n-grams never reach
    into the text before it.
    """
    texts = pc.fill_null(texts, "").to_pylist()
    gap = "\n" * (ORDER - 1)
    codes = _letters()[np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)]
    lengths = np.array([len(t) for t in texts])
    begins = (ORDER - 1) * np.arange(1, len(texts) + 1) + np.append(0, np.cumsum(lengths)[:-1])
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    for k in range(1, ORDER):
        keep[begins - k] = True
    kept = np.append(0, np.cumsum(keep))
    return codes[keep], kept[begins]


def _key(codes: np.ndarray) -> np.ndarray:
    """Hashes of n-grams given as rows of letters."""
    out = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        out = (out + column.astype(np.uint64) + np.uint64(1)) * _STEP
    return out


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each key, and whether it is there."""
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return at, sorted_keys[at] == keys


@dataclass
class LanguageModels:
    """Models of all languages; position k of the lists belongs to n-grams of k + 1 letters."""

    languages: list[str]
    keys: list[np.ndarray]  # sorted hashes of the n-grams that any language has
    logs: list[np.ndarray]  # (language, n-gram): log-probability of the last letter after the others
    contexts: list[np.ndarray]  # sorted hashes of the first letters of those n-grams
    backoff: list[np.ndarray]  # (language, context): log weight of the shorter n-gram
    floor: float  # log-probability of a letter never seen
    usual: np.ndarray | None = None  # per language: mean cross-entropy of calibration texts
    allowed: np.ndarray | None = None  # per language: how far above a text may lie, see _excess

    def totals(self, codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text per language, and each text's number of n-grams."""
        ends = np.append(begins[1:] - (ORDER - 1), len(codes) - (ORDER - 1))
        inside = np.zeros(len(codes) + 1, np.int64)
        np.add.at(inside, begins, 1)
        np.add.at(inside, ends, -1)
        where = np.flatnonzero(np.cumsum(inside)[:-1])
        counts = ends - begins
        sums = np.zeros((len(self.languages), len(begins)))
        full = np.flatnonzero(counts > 0)
        if len(where):
            starts = np.append(0, np.cumsum(counts[full])[:-1])
            for row, logs in zip(sums, self._logs(codes, where, ORDER)):
                row[full] = np.add.reduceat(logs, starts, dtype=np.float64)
        return sums, counts

    def _logs(self, codes: np.ndarray, where: np.ndarray, order: int) -> Iterator[np.ndarray]:
        """Per language, the log-probability of the letter at each place."""
        if order == 0:
            for _ in self.languages:
                yield np.full(len(where), self.floor, np.float32)
            return
        context = np.zeros(len(where), np.uint64)
        for k in range(order - 1, 0, -1):
            context = (context + codes[where - k] + np.uint64(1)) * _STEP
        at, known = _find(self.keys[order - 1], (context + codes[where] + np.uint64(1)) * _STEP)
        rest = np.flatnonzero(~known)
        if len(rest):
            parent, seen = _find(self.contexts[order - 1], context[rest])
            shorter = self._logs(codes, where[rest], order - 1)
        for row in range(len(self.languages)):
            logs = self.logs[order - 1][row][at]
            if len(rest):
                logs[rest] = next(shorter) + np.where(seen, self.backoff[order - 1][row][parent], np.float32(0))
            yield logs

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: best language, cross-entropy, confidence, excess over calibration, number of letters."""
        codes, begins = letter_runs(texts)
        sums, counts = self.totals(codes, begins)
        letters = np.append(0, np.cumsum(codes != 0))
        ends = np.append(begins[1:], len(codes))
        letters = letters[ends] - letters[begins]
        if not self.languages:
            none = np.zeros(len(texts))
            return none.astype(int), none + np.nan, none, none, letters
        entropy = -sums / np.maximum(counts, 1)
        best = entropy.argmin(axis=0)
        lowest = entropy.min(axis=0)
        # Letters depend on each other, so a long text is no more than 100 independent votes.
        confidence = 1 / np.exp(-(entropy - lowest) * np.minimum(counts, 100)).sum(axis=0)
        usual = self.usual[best] if self.usual is not None else lowest
        return best, lowest, confidence, _excess(lowest - usual, counts), letters


def _excess(above: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cross-entropy above the usual, in units that allow short texts more."""
    return above / (0.05 + 1 / np.sqrt(np.maximum(counts, 1)))


def _kneser_ney(grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModels:
    """Interpolated Kneser-Ney from counts of the longest n-grams (rows of letters)."""
    levels = []
    for order in range(ORDER, 0, -1):  # shorter n-grams count the different letters before them
        key = _key(grams)
        if order < ORDER:
            _, one, counts = np.unique((key + language.astype(np.uint64)) * _STEP, return_index=True, return_counts=True)
            grams, language, key = grams[one], language[one], key[one]
        levels.append((grams, language, counts, key))
        grams = grams[:, 1:]
    keys, logs, contexts, backoff = [], [], [], []
    floor = -np.log(len(np.unique(levels[-1][0])) + 1.0)
    for grams, language, counts, key in reversed(levels):
        union, first = np.unique(key, return_index=True)
        parents = _key(grams[:, :-1])
        parent_union, parent_of = np.unique(parents[first], return_inverse=True)
        if keys:
            at, _ = _find(keys[-1], _key(grams[first][:, 1:]))
            lower = np.exp(logs[-1][:, at])
        else:
            lower = np.full((len(languages), len(union)), np.exp(floor))
        own, weight = np.zeros((len(languages), len(union))), np.ones((len(languages), len(parent_union)))
        for row in range(len(languages)):
            mine = language == row
            c = counts[mine]
            once, twice = (c == 1).sum(), (c == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            parent = np.searchsorted(parent_union, parents[mine])
            total, types = np.bincount(parent, c, len(parent_union)), np.bincount(parent, minlength=len(parent_union))
            seen = total > 0
            weight[row, seen] = discount * types[seen] / total[seen]
            own[row, np.searchsorted(union, key[mine])] = (c - discount) / total[parent]
        keys.append(union)
        logs.append(np.log(own + weight[:, parent_of] * lower).astype(np.float32))
        contexts.append(parent_union)
        backoff.append(np.log(weight).astype(np.float32))
    return LanguageModels(languages, keys, logs, contexts, backoff, float(floor))


def fit_language_models(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                        sample: int = 1500, margin: float = 2.0) -> LanguageModels:
    """Fit on about ``sample`` labelled documents per language, chosen by a hash of their id.

    Rows with a null language or text are left out.  Three quarters of the
    sample are counted; the rest calibrates rejection: ``margin`` times the
    largest excess that a calibration text shows is allowed, or ``margin``
    times ``LEAST_EXCESS``, so that short or mixed texts stay when the sample
    happens to hold none.  Without a labelled text no language is known: texts
    with letters then get ``und`` and are not rejected.
    """
    nothing_learnt = LanguageModels([], [], [], [], [], 0.0, allowed=np.array([np.inf]))
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return nothing_learnt
    languages = sorted(sizes)
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(5)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.coalesce(*[F.when(F.col(lang_col) == name, F.lit(min(1.0, sample / sizes[name]))) for name in languages])
    chosen = known.where(draw < share).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        ((F.pmod(F.xxhash64(F.col(id_col), F.lit(6)), F.lit(4)) == 0) & (F.lit(sample) > 8)).alias("held"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=1 << 20):
            which = batch.column("lang").to_numpy(zero_copy_only=False)
            for name in set(which):
                codes, begins = letter_runs(batch.column("text").filter(pa.array(which == name)))
                rows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
                ends = np.append(begins[1:] - (ORDER - 1), len(codes) - (ORDER - 1))
                inside = np.concatenate([np.arange(a, b) for a, b in zip(begins, ends)] or [begins]).astype(np.int64)
                rows = rows[inside - ORDER + 1]
                _, first, n = np.unique(_key(rows), return_index=True, return_counts=True)
                grams = rows[first]
                yield pa.record_batch([pa.array([name] * len(n)), *(pa.array(c.astype(np.int32)) for c in grams.T), pa.array(n)],
                                      names=["lang", *letters, "n"])

    letters = [f"c{k}" for k in range(ORDER)]
    counted = (chosen.where("not held").select("text", "lang").mapInArrow(count, f"lang string, {', '.join(f'{c} int' for c in letters)}, n long")
               .groupBy("lang", *letters).agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return nothing_learnt
    models = _kneser_ney(counted[letters].to_numpy(np.uint32), np.searchsorted(languages, counted["lang"].to_numpy(str)),
                         counted["n"].to_numpy(), languages)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=1 << 20):
            codes, begins = letter_runs(batch.column("text"))
            sums, counts = models.totals(codes, begins)
            own = np.searchsorted(languages, batch.column("lang").to_numpy(zero_copy_only=False).astype(str))
            yield pa.record_batch([pa.array(own), pa.array(-sums[own, np.arange(len(own))] / np.maximum(counts, 1)), pa.array(counts)],
                                  names=["own", "entropy", "n"])

    held = chosen.where("held").select("text", "lang").mapInArrow(measure, "own long, entropy double, n long").where("n > 1").toPandas()
    models.usual, models.allowed = np.full(len(languages), -models.floor), np.full(len(languages), np.inf)
    for row, texts in held.groupby("own"):
        models.usual[row] = np.average(texts["entropy"], weights=np.minimum(texts["n"], 1000))
        models.allowed[row] = margin * max(_excess(texts["entropy"] - models.usual[row], texts["n"].to_numpy()).max(), LEAST_EXCESS)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text.

    Returns ``id_col``, lang_pred, score (confidence among the known languages,
    0 to 1), cross_entropy (nats per letter) and rejected, one row per input
    row.  Texts that are null or have no letter get ``und``, score 0 and are
    rejected.  Texts unlike all known languages keep their nearest language but
    are rejected too.  Other columns are ignored.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in text_chunks(batches, limit=1 << 20):
            best, entropy, confidence, excess, letters = models.judge(batch.column("text"))
            none = letters == 0
            rejected = none | (excess > models.allowed[best])
            yield pa.record_batch([batch.column("doc"), pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                                   pa.array(np.where(none, 0.0, confidence)), pa.array(np.where(none, np.nan, entropy), from_pandas=True), pa.array(rejected)],
                                  names=["doc", "lang_pred", "score", "cross_entropy", "rejected"])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc {kind}, lang_pred string, score double, cross_entropy double, rejected boolean").withColumnRenamed("doc", id_col)


def keep_known_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``identify_languages`` does not reject, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text_col, 1 << 20):
            best, _, _, excess, letters = models.judge(batch.column(text_col))
            yield batch.filter(pa.array((letters > 0) & (excess <= models.allowed[best])))

    return docs.mapInArrow(keep, docs.schema)
