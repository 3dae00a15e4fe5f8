"""Token counts against the tokenizer itself, on invented texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from shelfwise.llm.token_counts import count_tokens

PARTS = ["word", " word", "  ", "\n", "\n\n ", "\t", "'re", "don't ", "'", "42", " 7", "ÄÖ", "é", "文字", "😀", "!?", "<|endoftext|>", "<|endo", " ", "　 ",
         "\0", "\x1f", "ab" * 30, " " * 40, "  <|endoftext|>  "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("piece,overlap", [(60, 30), (32_768, 256)])
def test_counts_equal_the_tokenizers(spark, path, piece, overlap):
    rng = random.Random(piece)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 80))) for _ in range(400)] + [None, "", " ", "\n", "x" * 5000, "plain words " * 4000, "end " * 100_000]
    texts += texts[:50]
    docs = spark.createDataFrame([(i // 2, t, "clash", i) for i, t in enumerate(texts)], "doc_id int, text string, key string, n int")
    tokenizer = Tokenizer.from_file(path)
    want = []
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want.append((i // 2, len((text or "").encode()), n, n > 1024))
    assert sorted(map(tuple, count_tokens(docs, path, piece=piece, overlap=overlap).collect())) == sorted(want)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_counts_with_a_tokenizer_that_changes_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Words  and MORE words " * 3000
    got = count_tokens(spark.createDataFrame([(1, text)], "doc_id int, text string"), path).first()
    assert got.n_tokens == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
