"""Find licence notices in texts.

Licence phrases and longer notices are kept in a positional index of their words.
Each notice is filed under the word of its key phrase that is rarest in the corpus.
Where a text has such a word, its position says where the notice would begin, and the
other words are compared there.  A notice may differ in some words, but its key phrase
must stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import ALPHANUMERIC, find_words, text_chunks


class Notice(NamedTuple):
    label: str
    text: str
    key: str  # words of the text that must stand exactly; the whole text for a phrase


def phrase(label: str, text: str) -> Notice:
    return Notice(label, text, text)


PHRASES = (phrase("mit", "under the mit license"), phrase("apache-2", "apache license version 2"), phrase("cc-by-nc", "cc by nc"))

# How files under the GNU licences name theirs, with or without "either" and later versions.
GNU_HEADERS = tuple(
    phrase(f"{label}-{version}", f"gnu {name} public license as published by the free software foundation {either}version {version}")
    for label, name, version in (("agpl", "affero general", 3), ("gpl", "general", 2), ("gpl", "general", 3)) for either in ("", "either "))

# Names and opening sentences of common public licences, as their texts state them.
NOTICES = (
    *GNU_HEADERS,
    phrase("agpl-3", "gnu affero general public license version 3"),
    phrase("all-rights-reserved", "all rights reserved"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("gpl-2", "gnu general public license version 2"),
    phrase("gpl-3", "gnu general public license version 3"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("mpl-2", "mozilla public license version 2"),
    Notice("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license "
           "is distributed on an as is basis", "distributed on an as is basis"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted", "for any purpose with or without fee"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files", "permission is hereby granted free of charge"),
)
LEAST_SCORE = 0.7
BLOCK = 4096  # places compared at a time


class _Index(NamedTuple):
    """All notices' words one after another, and where their rarest words lead to, sorted by word."""

    words: np.ndarray
    weights: np.ndarray  # each word's share in its notice's rarity
    in_key: np.ndarray
    starts: np.ndarray  # where each notice begins in ``words``, and the end
    lookup: np.ndarray  # the rarest words of all notices, sorted
    notice: np.ndarray  # for each of them, its notice
    place: np.ndarray  # and its place there


def _index(notices: tuple[Notice, ...], rarity: dict[int, float]) -> _Index:
    words, weights, in_key, entries = [], [], [], []
    for number, notice in enumerate(notices):
        own, key = _hashes(notice.text), _hashes(notice.key)
        begin = next((i for i in range(len(own) - len(key) + 1) if (own[i:i + len(key)] == key).all()), None)
        if begin is None or not len(key):
            raise ValueError(f"the key phrase of {notice.label!r} is not part of its text")
        rare = np.array([rarity[w] for w in own.tolist()])
        # The key phrase must stand, so its rarest word finds every place that counts.
        place = begin + int(rare[begin:begin + len(key)].argmax())
        entries.append((own[place], number, place))
        words.append(own)
        weights.append(rare / rare.sum())
        in_key.append((np.arange(len(own)) >= begin) & (np.arange(len(own)) < begin + len(key)))
    lookup, notice, place = (np.array(x) for x in zip(*sorted(entries)))
    starts = np.cumsum([0, *map(len, words)])
    return _Index(*map(np.concatenate, (words, weights, in_key)), starts, lookup.astype(np.uint64), notice, place)


def _hashes(text: str) -> np.ndarray:
    return find_words(pa.array([text]), ALPHANUMERIC).hashes


def _spread(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from ``low[i]`` on, ``counts[i]`` of them, for every i in turn."""
    return np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _places(hashes: np.ndarray, ends: np.ndarray, text_of: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Notices found in the words of some texts: their numbers, first words, and the rarity-weighted share of words that stand.

    Each word is looked up once among the notices' rarest ones.  A hit tells where
    the notice would begin; only those whose key phrase stands there are compared
    word by word, in blocks.
    """
    low, high = (np.searchsorted(index.lookup, hashes, side) for side in ("left", "right"))
    hits = np.flatnonzero(high > low)
    counts = (high - low)[hits]
    entry, at = _spread(low[hits], counts), np.repeat(hits, counts)
    number, begins = index.notice[entry], at - index.place[entry]
    sizes = np.diff(index.starts)[number]
    first = np.concatenate([[0], ends[:-1]])
    fits = (begins >= first[text_of[at]]) & (begins + sizes <= ends[text_of[at]])
    number, begins, sizes = number[fits], begins[fits], sizes[fits]
    found, scores = [np.zeros(0, bool)], [np.zeros(0)]
    for i in range(0, len(number), BLOCK):
        own, count = number[i:i + BLOCK], sizes[i:i + BLOCK]
        word = _spread(index.starts[own], count)
        same = index.words[word] == hashes[_spread(begins[i:i + BLOCK], count)]
        from_ = np.cumsum(count) - count
        score = np.add.reduceat(same * index.weights[word], from_)
        found.append(np.logical_and.reduceat(same | ~index.in_key[word], from_) & (score >= LEAST_SCORE))
        scores.append(np.minimum(score, 1.0))
    found = np.concatenate(found)
    return number[found], begins[found], np.concatenate(scores)[found]


def word_rarity(docs: DataFrame, words: set[int], text_col: str = "text") -> dict[int, float]:
    """Inverse document frequency of the given word hashes over all texts."""
    wanted = np.array(sorted(words), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(len(wanted), np.int64), 0
        for batch in text_chunks(batches):
            found = find_words(batch.column("text"), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(wanted, found.hashes), len(wanted) - 1)
            hits = np.flatnonzero(wanted[at] == found.hashes)
            text = np.searchsorted(found.at, hits, side="right") - 1
            held += np.bincount(np.unique(text * len(wanted) + at[hits]) % len(wanted), minlength=len(wanted))
            texts += batch.num_rows
        yield pa.record_batch([pa.array(np.arange(len(wanted) + 1)), pa.array(np.append(held, texts))], names=["word", "n"])

    totals = dict(docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    texts = totals.get(len(wanted), 0)
    return {int(w): float(np.log((texts + 1) / (totals.get(i, 0) + 0.5)) + 0.01) for i, w in enumerate(wanted)}


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All licence notices of every text.

    Returns ``id_col``, n_words and matches, an array of (label, word, score,
    is_phrase) ordered by word: word is the notice's first word in the text, from
    0; is_phrase tells the ``phrases`` from the other ``notices``.  One row per
    input row; null and empty texts have no words and no matches.  A phrase
    that stands several times is listed each time.  Other columns are ignored.

    Reads the texts twice: once to count how rare the notices' words are.
    """
    every = (*phrases, *notices)
    index = _index(every, word_rarity(docs, {int(h) for n in every for h in _hashes(n.text)}, text_col))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            text_of = np.repeat(np.arange(batch.num_rows), np.diff(words.at))
            number, begins, score = _places(words.hashes, words.at[1:], text_of, index)
            order = np.lexsort((number, begins))
            number, begins, score = number[order], begins[order], score[order]
            matches = pa.StructArray.from_arrays(
                [pa.array([every[i].label for i in number], pa.string()), pa.array(begins - words.at[text_of[begins]] if len(begins) else begins),
                 pa.array(score), pa.array(number < len(phrases))], names=["label", "word", "score", "is_phrase"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.at).astype(np.int32)), matches)
            yield pa.record_batch([batch.column("doc"), pa.array(np.diff(words.at)), lists], names=["doc", "n_words", "matches"])

    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    found = "array<struct<label:string,word:bigint,score:double,is_phrase:boolean>>"
    return rows.mapInArrow(scan, f"doc {kind}, n_words long, matches {found}").withColumnRenamed("doc", id_col)


def license_digest(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per text: counts, first and last place of the phrases, labels and the best score."""
    base = F.filter("matches", lambda m: m["is_phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    words = F.transform(base, lambda m: m["word"])
    return scanned.select(id_col, "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
                          F.array_max(words).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                          F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))
