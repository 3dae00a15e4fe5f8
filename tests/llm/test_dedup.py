"""Exact and near duplicates against brute force, on invented rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import ngram_jaccard
from shelfwise.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, n long, root string"


def test_exact_duplicates(spark):
    texts = ["a  b", "a b", "a\tb", None, "", " ", "a B", "x" * 50_000, "x" * 50_000, "a b "]
    docs = spark.createDataFrame([(100 - i, t, 1, "clash") for i, t in enumerate(texts)], SCHEMA)
    norm = {100 - i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(texts)}
    want = []
    for doc, text in norm.items():
        same = [d for d, t in norm.items() if t == text]
        want.append((doc, min(same), len(same), doc == min(same), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == sorted(want)
    # A hash that collides must not join different texts.
    weak = exact_duplicates(docs, content_hash=lambda t: F.length(t) % 2)
    assert sorted(map(tuple, weak.collect())) == sorted(want)
    assert exact_duplicates(docs.limit(0)).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def near_copies(seed, groups, copies):
    """Texts with up to a few words changed, so that some pairs lie just above and some just below the threshold."""
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        base = [rng.choice("abcdefghij") + rng.choice("klmnopqrst") * rng.randint(1, 3) for _ in range(rng.randint(5, 80))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            out.append(" ".join(words[:len(words) - rng.randint(0, 3)]))
    return out


@pytest.mark.parametrize("block", [ngram_jaccard.LIST_BLOCK, 8])
def test_ngram_components(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_jaccard, "LIST_BLOCK", block)  # small blocks cut the lists of a group
    texts = near_copies(3, 12, 14) + [None, "", " ", "one", "ONE", "one two", "a b c d", "a b c d e", "A  b\nc d e", "a b c d e f"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, 7, "clash") for d, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard.ngram_components(docs).collect()}
    assert got == brute_force(rows)


def test_links_of_components_that_grow_in_turn():
    c = set(range(20))
    a1, b1 = c - {0, 1} | {20, 21}, c - {2, 3} | {30, 31}  # both link with c, not with each other
    a2, b2 = a1 - {4, 5} | {22, 23}, b1 - {6, 7} | {32, 33}  # these only with a1 and b1
    sets = [a1, b1, c, b2, a2]
    size = np.full(5, 20)
    grams = np.concatenate([sorted(s) for s in sets])
    links = ngram_jaccard.local_links(np.arange(5), np.array([0, 1, 2, 1, 0]), size, size, grams, np.arange(6) * 20, 75)
    assert {frozenset(link) for link in links} == {frozenset((0, 2)), frozenset((1, 2))}


def test_ngram_components_of_nothing(spark):
    assert ngram_jaccard.ngram_components(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", [" ".join("abcdef"[:n]) for n in range(7)])
def test_ngram_components_of_one_short_text(spark, text):
    row = ngram_jaccard.ngram_components(spark.createDataFrame([(1, text, 0, "")], SCHEMA)).first()
    assert tuple(row) == (1, max(len(text.split()) - 4, min(len(text), 1)), 1)
