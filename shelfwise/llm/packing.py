"""Pack tokenised documents into training sequences of a fixed length.

Documents are laid end to end and cut into windows.  Only the global position of
each document is needed for that, and two passes give it: the first tokenises and
counts each partition's ids, prefix sums over those counts say where each
partition begins, and the second pass cuts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from shelfwise.llm.words import SPACE, byte_classes, find_words, text_chunks
from shelfwise.session import scratch_path

_CASED = byte_classes(SPACE, lower=False)
# Words that one worker process remembers the ids of, about 30 bytes each.
REMEMBERED_WORDS = 1_000_000
# Words that are encoded at a time; bounds the Python objects made for them.
ENCODED_AT_ONCE = 20_000


class WordEncoder:
    """Token ids of whole texts.

    Text repeats its words, so with a tokenizer that lowers case and splits words
    by the pattern below, and so never joins them over white space, each distinct
    word is encoded once and its ids are looked up afterwards.  Words of printable
    ASCII and Latin letters skip the tokenizer's general normalising and splitting
    steps, which do no more to them than that.  With any other tokenizer, texts
    are encoded whole.
    """

    _PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    _PIECES = regex.compile(_PATTERN)
    _STEPS = {
        "normalizer": {"type": "Sequence", "normalizers": [
            {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": _PATTERN}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    }

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        own = json.loads(self.tokenizer.to_str())
        self.by_word = (all(own[step] == known for step, known in self._STEPS.items()) and own["truncation"] is own["padding"] is None
                        and not any(t["normalized"] or any(c.isspace() for c in t["content"]) for t in own["added_tokens"]))
        self.general = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.simple = normalizers.Sequence([]), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts = np.zeros(0, np.uint64), np.zeros(1, np.int64)
        self.order, self.ids = np.zeros(0, np.int64), np.zeros(0, self.dtype)

    def _ids(self, texts: list[str], steps: tuple) -> list[list[int]]:
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = steps
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def _encode(self, words: list[str]) -> list[list[int]]:
        plain = [bool(self._PLAIN.fullmatch(w)) and "<|" not in w for w in words]
        pieces = [self._PIECES.findall(w.lower()) if p else () for w, p in zip(words, plain)]
        distinct = list({x for own in pieces for x in own})
        known = dict(zip(distinct, self._ids(distinct, self.simple)))
        rest = iter(self._ids([w for w, p in zip(words, plain) if not p], self.general))
        return [[i for x in own for i in known[x]] if p else next(rest) for own, p in zip(pieces, plain)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, concatenated, and where each text's begin (one entry more at the end)."""
        if not self.by_word:
            whole = [np.array(ids, self.dtype) for ids in self._ids([t or "" for t in texts.to_pylist()], self.general)]
            return np.concatenate([self.ids[:0], *whole]), np.append(0, np.cumsum([len(ids) for ids in whole], dtype=np.int64))
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        words = find_words(texts, _CASED)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[place] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        if new.any():
            unknown, ids, lengths = first[new], [self.ids], []
            for k in range(0, len(unknown), ENCODED_AT_ONCE):
                made = self._encode([words.segment(i).rstrip(SPACE).decode() for i in unknown[k:k + ENCODED_AT_ONCE]])
                lengths += [len(x) for x in made]
                ids.append(np.array([i for x in made for i in x], self.dtype))
            number = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(lengths))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
            self.ids = np.concatenate(ids)
            self.hashes, self.order = np.insert(self.hashes, place[new], distinct[new]), np.insert(self.order, place[new], number)
            place = np.searchsorted(self.hashes, distinct)
        word = self.order[place]  # of each distinct word, its number among the remembered ones
        begin, length = self.starts[word][which], (self.starts[word + 1] - self.starts[word])[which]
        upto = np.append(0, np.cumsum(length))
        return self.ids[np.repeat(begin - upto[:-1], length) + np.arange(upto[-1])], upto[words.at]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def sequence_ends(total: int, length: int) -> tuple[int, np.ndarray]:
    """Cut ``total`` ids: the number of full sequences, and the ends of the shorter ones after them.

    The rest is cut into powers of two, the lengths that need no padding.
    """
    full, rest = divmod(total, length)
    powers = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return full, full * length + np.cumsum(powers, dtype=np.int64)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut all documents into sequences of ``length`` ids.

    A document is the ids of its text and then ``end_id``; null and empty texts
    have that id alone.  Returns one row per piece of a document that lies in one
    sequence: ``id_col``, start (the document's ids before the piece), length,
    ids_crc32 (of the piece's ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (in the sequence) and, unless ``with_ids`` is off,
    token_ids (array<int>).  Every id
    is in exactly one piece.  Repeated rows are packed as often as they occur.
    An empty table gives no rows.  Other columns are ignored.

    ``tokenizer_path`` must exist on every executor.  Token ids are written once
    to the shared work folder; the Spark driver sees one count per partition.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer_path)
        for batch in text_chunks(batches):
            ids, at = encode.encode(batch.column("text"))
            counts = np.diff(at) + 1
            starts = before + np.append(0, np.cumsum(counts))
            before = int(starts[-1])
            blobs = pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            yield pa.record_batch([batch.column("doc"), pa.array(np.full(len(counts), part, np.int32)), pa.array(starts[:-1]),
                                   pa.array(counts), blobs], names=["doc", "part", "before", "n", "ids"])

    path = scratch_path(spark, "token-ids")
    source.mapInArrow(tokenise, f"doc {kind}, part int, before long, n long, ids binary").write.parquet(path)
    stored = spark.read.parquet(path)
    totals = sorted(tuple(r) for r in stored.groupBy("part").agg(F.sum("n")).collect())
    begins = dict(zip([p for p, _ in totals], [0, *np.cumsum([n for _, n in totals]).tolist()]))
    full, ends = sequence_ends(sum(n for _, n in totals), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer_path).dtype
        for batch in text_chunks(batches, "ids"):
            rows = []
            for doc, part, before, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc", "part", "before", "n", "ids"))):
                ids = np.append(np.frombuffer(ids, dtype), end_id).astype("<u4")
                at, last = begins[part] + before, begins[part] + before + n
                here = at
                while here < last:
                    sequence = here // length
                    begin, end = sequence * length, (sequence + 1) * length
                    if sequence >= full:
                        k = int(np.searchsorted(ends, here, side="right"))
                        sequence, begin, end = full + k, int(ends[k - 1]) if k else full * length, int(ends[k])
                    end = min(end, last)
                    piece = ids[here - at:end - at]
                    rows.append((doc, here - at, end - here, zlib.crc32(piece), n, sequence, here - begin, piece))
                    here = end
            *columns, pieces = zip(*rows)
            columns = [pa.array(columns[0], batch.schema.field("doc").type), *(pa.array(c, pa.int64()) for c in columns[1:])]
            if with_ids:
                at = np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(pieces).astype(np.int32))))
            yield pa.record_batch(columns, names=names)

    names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["token_ids"] * with_ids]
    schema = ", ".join([f"doc {kind}", *(f"{c} long" for c in names[1:7]), *["token_ids array<int>"] * with_ids])
    return stored.mapInArrow(cut, schema).withColumnRenamed("doc", id_col)
