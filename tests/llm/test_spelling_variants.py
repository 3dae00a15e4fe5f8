"""Spelling variants against comparing all pairs of words, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfwise.llm.spelling_variants import SPELT_OUT, group_spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(texts, shortest, least):
    lowered = (re.sub("[A-Z]+", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    forms, sizes = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        sizes[word], forms[word] = len(others), best if best and counts[best] >= 2 * n else None
    out = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, forms[word], root, n, sizes[word], counts.get(forms[word])))
    return sorted(out)


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aab\u00e9", k=rng.randint(4, 7))) for _ in range(120)]
    long = ["ab" * 30, "ab" * 29 + "a", "ab" * 29 + "aa", "b" + "ab" * 30, "c" * SPELT_OUT, "c" * (SPELT_OUT - 1), "c" * (SPELT_OUT + 1), "c" * (SPELT_OUT - 2)]
    texts = [" ".join(rng.choices(words, k=40)).replace("aab", "AaB") for _ in range(60)]
    texts += ["7".join([w] * rng.randint(3, 40)) for w in long] + [None, "", "\u00d7\u00f7 abcde1abcde\u0100abcde \u00c9clair \u00e9clair", "x" * 70_000 + " y"] * 3 + texts[:5]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(5)
    got = sorted(map(tuple, group_spellings(docs).collect()))
    assert got == expected(texts, 5, 3)
    assert group_spellings(docs.limit(0)).count() == 0
