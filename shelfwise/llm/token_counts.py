"""Count the tokens of texts of any length, exactly as a tokenizer gives them.

Long texts are cut into overlapping pieces, so that one text is spread over many
tasks.  A piece may begin inside a word, and so begin with wrong tokens.  The
tokenizers served here first split a text into words, and where a word begins, the
rest of the split depends on the text from there on alone.  So from the first place
where a word begins in both of two overlapping pieces, both have the same, right
tokens, and the counts are spliced there.  Where an overlap has no such place, as in
a run of letters without end, the text is cut again with wider overlaps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.words import SPACE, hash_runs, text_chunks
from shelfwise.session import ensure_checkpoint_dir

# Characters of a piece, and those it shares with the next one.
PIECE, OVERLAP = 32_768, 256
# Words that one worker process remembers the token counts of, about 20 bytes each.
REMEMBERED_WORDS = 2_000_000
_BYTES = bytes([0xFF, *range(1, 256)])  # 0xFF is in no UTF-8 text, and a zero byte would count for nothing in a hash
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACE, np.uint8))


class TokenCounter:
    """Counts tokens with the tokenizer file at ``path``.

    ``splits_locally`` tells whether the tokenizer takes texts as they are and
    splits them byte by byte into words with the white space before them.  Then
    each distinct word is encoded once and its count remembered.  Texts with
    special tokens or rare kinds of white space are encoded whole, and so are
    all texts if the tokenizer works otherwise.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        own = json.loads(self.tokenizer.to_str())
        steps = own["pre_tokenizer"] or {}
        self.splits_locally = (own["normalizer"] is own["post_processor"] is None and steps.get("type") == "ByteLevel" and steps["use_regex"]
                               and not steps["add_prefix_space"] and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in own["added_tokens"]))
        special = [t["content"] for t in own["added_tokens"]]
        # How far the end of a piece can change the words before it: a special token or a contraction may be cut.
        self.margin = max([3, *map(len, special)])
        self.unusual = "|".join([*map(re.escape, special), "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"])
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        return np.array([len(e) for k in range(0, len(texts), 10_000)
                         for e in self.tokenizer.encode_batch_fast(texts[k:k + 10_000], add_special_tokens=False)], np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        whole = pc.match_substring_regex(texts, self.unusual).to_numpy(zero_copy_only=False) if self.splits_locally else np.ones(len(texts), bool)
        out = np.zeros(len(texts), np.int64)
        out[whole] = self._encoded(texts.filter(pa.array(whole)).to_pylist())
        out[~whole] = self._by_word(texts.filter(pa.array(~whole)))
        return out

    def _by_word(self, texts: pa.Array) -> np.ndarray:
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        data = "".join(texts.to_pylist()).encode()
        if not data:
            return np.zeros(len(texts), np.int64)
        raw = np.frombuffer(data.translate(_BYTES), np.uint8)
        space = _IS_SPACE[raw]
        begins = space.copy()  # a word begins with the white space before it, and where a text begins
        begins[1:] &= ~space[:-1]
        texts_at = np.append(0, ends[:-1])
        begins[texts_at[texts_at < len(raw)]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(raw))
        distinct, first, which = np.unique(hash_runs(raw, starts, stops), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.hashes, self.counts = self.hashes[:0], self.counts[:0]
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct
        new[place == len(self.hashes)] = True
        if new.any():
            counts = self._encoded([data[starts[i]:stops[i]].decode() for i in first[new]])
            self.hashes, self.counts = np.insert(self.hashes, place[new], distinct[new]), np.insert(self.counts, place[new], counts)
            place = np.searchsorted(self.hashes, distinct)
        upto = np.append(0, np.cumsum(self.counts[place][which]))
        at = np.searchsorted(starts, np.append(texts_at, len(raw)))
        return np.diff(upto[at])

    def word_starts(self, pieces: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each piece its number of tokens, where its words begin, and how many tokens stand before each."""
        for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False):
            words, offsets = np.array(e.word_ids, np.int64), e.offsets
            before = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
            yield len(words), np.array([offsets[i][0] for i in before], np.int64), before


_COUNTERS: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The process's counter for a tokenizer file."""
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def splice(pieces: list[dict]) -> int | None:
    """Tokens of the text that these pieces, in order, make up; None where two overlap without a common word start.

    A piece has its number of tokens, and the word starts that it shares with
    the pieces before and after it (``head`` and ``tail``), each with the number
    of the piece's tokens before it.
    """
    total, entered = 0, 0
    for piece, after in zip(pieces, [*pieces[1:], None]):
        if after is None:
            return total + piece["n"] - entered
        head = dict(zip(after["head"], after["head_before"]))
        common = next(((before, head[at]) for at, before in zip(piece["tail"], piece["tail_before"]) if at in head), None)
        if common is None:
            return None
        total, entered = total + common[0] - entered, common[1]
    return 0


def _long_counts(texts: DataFrame, tokenizer_path: str, piece: int, overlap: int) -> DataFrame:
    """Columns key, n for the distinct texts of ``texts`` (columns key, text)."""
    shared = "array<bigint>"
    ends = f"key string, start long, n long, head {shared}, head_before {shared}, tail {shared}, tail_before {shared}"
    known, rest = None, texts
    while True:
        def cut(batches: Iterator[pa.RecordBatch], piece: int = piece, overlap: int = overlap) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches):
                for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                    starts = range(0, max(len(text) - overlap, 1), piece)
                    for k in range(0, len(starts), 64):
                        own = starts[k:k + 64]
                        yield pa.record_batch([pa.array([key] * len(own)), pa.array(own, pa.int64()), pa.array([text[s:s + piece + overlap] for s in own])],
                                              names=["key", "start", "text"])

        def encode(batches: Iterator[pa.RecordBatch], piece: int = piece, overlap: int = overlap) -> Iterator[pa.RecordBatch]:
            count = counter(tokenizer_path)
            for batch in text_chunks(batches, limit=1 << 20):
                rows = []
                texts = batch.column("text").to_pylist()
                for key, start, text, (n, at, before) in zip(batch.column("key").to_pylist(), batch.column("start").to_pylist(), texts, count.word_starts(texts)):
                    head, tail = at < overlap, (at >= piece) & (at <= len(text) - count.margin)
                    rows.append({"key": key, "start": start, "n": n, "head": at[head] + start, "head_before": before[head],
                                 "tail": at[tail] + start, "tail_before": before[tail]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.string()), ("start", pa.int64()), ("n", pa.int64()),
                                                                  *((c, pa.list_(pa.int64())) for c in ("head", "head_before", "tail", "tail_before"))]))

        def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = [splice(pieces) for pieces in batch.column("pieces").to_pylist()]
                yield pa.record_batch([batch.column("key"), pa.array(counts, pa.int64())], names=["key", "n"])

        pieces = rest.mapInArrow(cut, "key string, start long, text string").repartition("key", "start").mapInArrow(encode, ends)
        # Equal texts have equal pieces, of which the set keeps one.
        found = (pieces.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "n", "head", "head_before", "tail", "tail_before"))).alias("pieces"))
                 .mapInArrow(join, "key string, n long").checkpoint())
        known = found.where("n is not null") if known is None else known.union(found.where("n is not null"))
        failed = found.where("n is null").select("key")
        if failed.isEmpty():
            return known
        rest, piece, overlap = texts.join(failed, "key", "left_semi"), piece * 8, overlap * 64


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                 piece: int = PIECE, overlap: int = OVERLAP) -> DataFrame:
    """Token counts of whole texts, without tokens added at their begin or end.

    Returns ``id_col``, n_bytes (in UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens), one row per input row; null texts count as empty.  Texts
    of more than ``piece`` characters are counted in pieces, and their copies
    once.  Other columns are ignored.  ``tokenizer_path`` names a file of the
    tokenizers library on every machine.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = batch.column("text")
            yield pa.record_batch([batch.column("doc"), pc.binary_length(texts).cast(pa.int64()), pa.array(counter(tokenizer_path).count(texts))],
                                  names=["doc", "n_bytes", "n"])

    counted = f"doc {kind}, n_bytes long, n long"
    if counter(tokenizer_path).splits_locally:
        long = rows.where(F.length("text") > piece).withColumn("key", F.sha2("text", 256))
        counts = _long_counts(long.select("key", "text"), tokenizer_path, piece, overlap)
        found = rows.where(F.length("text") <= piece).mapInArrow(count, counted).union(
            long.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), "key").join(counts, "key").select("doc", "n_bytes", "n"))
    else:
        found = rows.mapInArrow(count, counted)
    return found.select(F.col("doc").alias(id_col), "n_bytes", F.col("n").alias("n_tokens"), (F.col("n") > limit).alias("over_limit"))
