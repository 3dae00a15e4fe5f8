"""Phrase counts and collocations against plain counting, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm.collocations import collocations, frequent_beginnings, frequent_suffixes, known_beginnings


def expected(rows, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: n for key, n in counts.items() if n >= least and len(key[1]) > 1}
    out = []
    for (lang, phrase), a in candidates.items():
        inside = lambda other: any(other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
        if any(own == lang and len(other) > len(phrase) and n >= a and inside(other) for (own, other), n in candidates.items()):
            continue
        score, k = min((1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        out.append((lang, -score, -a, " ".join(phrase), counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang]))
    result, rank = [], Counter()
    for lang, score, a, phrase, l, r, n in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase, -a, l, r, n, -score))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_counting(spark, seed):
    rng = random.Random(seed)
    words = ["a", "B", "b", "cc", "\u00c4", "\u00e4", "\u6587", "x\0", "x", "a\1", "of", "the"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " . "]) for _ in range(rng.randint(0, 60))))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, None), ("fr", " . "), ("en", "the very same line " * 30)] + [("en", "of the hot pair " + rng.choice(words))] * 40
    rows += [("de", "aa bb " * 20_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(7)
    got = collocations(docs, least=5, top=40, suffixes_per_task=200).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == expected(rows, 5, 5, 40)
    assert collocations(docs.limit(0)).count() == 0


def test_partitioning_finds_beginnings_also_across_tasks():
    rng = np.random.default_rng(3)
    rows = rng.integers(1, 4, (3000, 4)) * (np.cumsum(rng.random((3000, 4)) < 0.1, axis=1) == 0)
    rows = rows[rows[:, 0] > 0]
    rows = rows[np.lexsort(rows.T[::-1])]
    plain = Counter(tuple(r[:k]) for r in rows.tolist() for k in range(1, 5) if r[k - 1])
    for tasks in (1, 5, 40):
        total = Counter()
        for own in np.array_split(rows, tasks):
            for which, depth, n in frequent_beginnings(own.T, np.ones(len(own), np.int64), np.isin(np.arange(len(own)), [0, len(own) - 1]), 50):
                total[tuple(own[which][:depth].tolist())] += n
        assert {k: n for k, n in total.items() if n >= 50} == {k: n for k, n in plain.items() if n >= 50}


def test_suffixes_end_before_rare_triples(spark):
    # Invented texts: every pair of words is frequent, but only one line comes often enough for longer phrases.
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrst") for _ in range(400)) for _ in range(100)] + ["u v w x y"] * 60
    rows = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").repartition(4)
    pairs = known_beginnings(rows, 50).where("pair is not null").checkpoint()
    sent = frequent_suffixes(rows, pairs, 50, 5).groupBy("phrase").sum("n").collect()
    assert {phrase for phrase, _ in sent if len(phrase.split()) > 2} == {"u v w x y", "v w x y", "w x y"}
    assert sum(n for _, n in sent) == pairs.groupBy().sum("n").first()[0]
