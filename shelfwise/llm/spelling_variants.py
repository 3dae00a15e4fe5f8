"""Group spelling variants: words that differ by one letter replaced, inserted or left out.

Each word is marked at its end and turned so that every letter comes last once.  In
the sorted list of all these rotations, words that differ in their last letter, or
that lack it, share the beginning before it.  So each such group is read once and
every pair of variants meets in exactly one group.  A group holds at most one word
for each letter and one without it, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import text_chunks
from shelfwise.session import ensure_checkpoint_dir

# Runs of A-Z, a-z and the letters U+00C0 to U+00FF, in lower-cased UTF-8.
_RUNS = re.compile(rb"(?:[a-z]++|(?:\xc3[\x80-\xbf])++)++")
END = "$"
# Words that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
# Letters of a rotation that are kept as they are; the rest is replaced by a hash, so that very long words take no more room.
SPELT_OUT = 48
_PRIME = (1 << 127) - 1
_BASE = 0x5DEECE66D5DEECE66D5DEECE66D


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array([w.decode() for w in counts], pa.string())
        return pa.record_batch([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for batch in text_chunks(batches):
        for text in batch.column("text"):
            if text.is_valid:
                counts.update(m[0] for m in _RUNS.finditer(text.as_buffer().to_pybytes().lower()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
    yield counted()


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """Columns word, n: words of at least ``shortest`` letters that occur ``least`` times in all texts."""
    return (docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word string, n long").where(F.length("word") >= shortest)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def rotations(word: str) -> Iterator[tuple[str, bool, bool]]:
    """The rotations of a marked word, as (letters, skips, first).

    Each comes whole and, unless the mark is last, without its last letter
    (``skips``).  ``first`` is false where the letter left out repeats the one
    before it in the word, as leaving out either gives the same shorter word.
    """
    marked = word + END
    twice, n, upto, power = marked * 2, len(marked), [0], [1]
    if n > SPELT_OUT:
        for letter in twice:
            upto.append((upto[-1] * _BASE + ord(letter)) % _PRIME)
            power.append(power[-1] * _BASE % _PRIME)

    def letters(start: int, length: int) -> str:
        if length <= SPELT_OUT:
            return twice[start:start + length]
        middle, end = start + SPELT_OUT, start + length
        return f"{twice[start:middle]}{length}:{(upto[end] - upto[middle] * power[end - middle]) % _PRIME:x}"

    yield marked if n <= SPELT_OUT else letters(0, n), False, True
    for i in range(1, n):
        yield letters(i, n), False, True
        yield letters(i, n - 1), True, i == 1 or word[i - 1] != word[i - 2]


def _turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = ((*turned, i, n) for i, word, n in zip(*(batch.column(c).to_pylist() for c in ("id", "word", "n"))) for turned in rotations(word))
        while own := list(islice(rows, 50_000)):
            yield pa.record_batch([pa.array(c) for c in zip(*own)], names=["beginning", "skips", "first", "id", "n"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of sorted rows, cut only where ``beginning`` changes."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        beginning = batch.column("beginning")
        changes = np.flatnonzero(pc.not_equal(beginning[1:], beginning[:-1]).to_numpy(zero_copy_only=False)) if batch.num_rows > 1 else ()
        if len(changes):
            last = int(changes[-1]) + 1
            yield pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept, batch = [], batch.slice(last)
        if batch.num_rows:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a group, how many near words the group has and which comes first; groups hold frequent words first."""
    for table in _whole_groups(batches):
        group = table["beginning"].combine_chunks().dictionary_encode()
        group = (group.combine_chunks() if isinstance(group, pa.ChunkedArray) else group).indices.to_numpy()
        skips, first, ids, n = (table[c].to_numpy() for c in ("skips", "first", "id", "n"))
        row, groups, none = np.arange(len(group)), int(group.max()) + 1, len(group)

        def lowest(which: np.ndarray) -> np.ndarray:
            out = np.full(groups, none)
            np.minimum.at(out, group[which], row[which])
            return out

        # Words without their last letter are near each other; the whole rotation, if there, is near those that count as lacking it.
        other = lowest(skips)
        second, shorter, longer = lowest(skips & (row != other[group])), lowest(~skips), lowest(skips & first)
        best = np.where(skips, np.where(row == other[group], second[group], other[group]), longer[group])
        best = np.where(skips & first, np.minimum(best, shorter[group]), best)
        near = np.where(skips, np.bincount(group[skips], minlength=groups)[group] - 1 + (first & (shorter[group] < none)),
                        np.bincount(group[skips & first], minlength=groups)[group])
        own = np.flatnonzero(near)
        yield pa.record_batch([pa.array(ids[own]), pa.array(near[own].astype(np.int64)), pa.array(ids[best[own]]), pa.array(n[best[own]])],
                              names=["id", "n_near", "near_id", "near_n"])


def group_spellings(docs: DataFrame, text_col: str = "text", shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Frequent words with the more frequent spelling that each is taken for.

    Two words are near if they differ by one letter replaced, inserted or left
    out.  A word's form is its most frequent near word (the smallest of several),
    if that occurs ``ratio`` times as often; its root is where the forms lead.
    Returns word, form, root, n, n_near, form_n for words of at least
    ``shortest`` letters with ``least`` occurrences; form and form_n are null
    without a form, and the root is then the word itself.  A-Z are lower-cased;
    null texts have no words.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text_col, shortest, least).orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint()
    turned = words.mapInArrow(_turn, "beginning string, skips boolean, first boolean, id long, n long")
    near = (turned.repartition("beginning").sortWithinPartitions("beginning", F.desc("n"), "id")
            .mapInArrow(_scan, "id long, n_near long, near_id long, near_n long")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_id").alias("id"))).alias("best")))
    near = words.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                 F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.id")).alias("form_id")).checkpoint()
    # Each round doubles the number of forms followed; counts grow by the ratio from form to form, so there are few.
    leads = near.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    while True:
        further = leads.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        leads = leads.join(further, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id"), F.col("next_id").isNotNull().alias("moved")).checkpoint()
        if leads.where("moved").isEmpty():
            break
        leads = leads.drop("moved")
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    return (near.join(leads.drop("moved"), "id", "left").join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
