"""Word hashing against plain Python splitting."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from shelfwise.llm.words import ALPHANUMERIC, SPACED, hash_word, hash_words, text_chunks

TEXTS = ["", None, "One two", "two", "  ", "x\0y one\n", "é É", "oneTWO one", "a" * 3000 + " b", "\u00a0 c-d c"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_hashes_follow_the_words():
    for classes, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = [re.findall(pattern, lower(t or "")) for t in TEXTS]
        hashes, at = hash_words(pa.array(TEXTS), classes)
        assert np.diff(at).tolist() == [len(w) for w in words]
        pairs = set(zip([w for own in words for w in own], hashes.tolist()))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})
    assert hash_word("one") == hash_words(pa.array(["x one"]), ALPHANUMERIC)[0][1]


def test_chunks_keep_all_rows():
    batch = pa.record_batch([pa.array(TEXTS)], names=["text"])
    parts = list(text_chunks(iter([batch, batch.slice(0, 0)]), limit=10))
    assert len(parts) > 2
    assert [t for p in parts for t in p.column(0).to_pylist()] == TEXTS


def test_words_of_the_same_letters_have_different_hashes():
    word, words = "a", []
    for _ in range(12):
        other = word.translate(str.maketrans("ab", "ba"))
        words += [word, other]
        word += other
    assert len({hash_word(w) for w in words}) == len(words)
