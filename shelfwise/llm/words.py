"""Words of many texts as arrays of 64-bit hashes, computed without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds the size of the temporary arrays.
CHUNK_BYTES = 4 << 20

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[0] = 0


def byte_classes(separators: bytes, lower: bool = True) -> bytes:
    """Translation table: separators become 0, A-Z become lower case if asked, other bytes stay.

    A NUL that is no separator becomes 0xFF, a byte that UTF-8 never uses.
    """
    table = bytearray(range(256))
    table[0] = 0xFF
    for c in range(ord("A"), ord("Z") + 1):
        table[c] = c + 32 * lower
    for c in separators:
        table[c] = 0
    return bytes(table)


# Words split at white space only, and words of ASCII letters, digits and all non-ASCII characters.
SPACE = b" \t\n\v\f\r"
SPACED = byte_classes(SPACE)
ALPHANUMERIC = byte_classes(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes ``data[start:end]``; runs lie next to each other, in order, and none is empty.

    Every place in a run has a factor of its own, unrelated to the others, so
    that no arrangement of the same bytes is likelier to collide than another.
    Zero bytes count for nothing.
    """
    hashes = np.empty(len(starts), np.uint64)
    factors = mix(np.arange(1, int((ends - starts).max(initial=0)) + 1, dtype=np.uint64))
    at = 0
    while at < len(starts):  # blocks of whole runs keep the arrays of eight bytes a character small
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), side="right")))
        lo, hi, length = starts[at], ends[to - 1], ends[at:to] - starts[at:to]
        values = _BYTE[data[lo:hi]]
        values *= factors[np.arange(lo, hi) - np.repeat(starts[at:to], length)]
        hashes[at:to] = np.add.reduceat(values, starts[at:to] - lo)
        at = to
    return mix(hashes)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


class Words(NamedTuple):
    """The words of several texts, in order."""

    hashes: np.ndarray  # of each word
    at: np.ndarray  # index of each text's first word, and the number of words
    starts: np.ndarray  # where each word begins in data
    data: bytes  # all texts in UTF-8

    def segment(self, i: int) -> bytes:
        """Word ``i`` with the separators that follow it."""
        return self.data[self.starts[i]:self.starts[i + 1] if i + 1 < len(self.starts) else len(self.data)]


def hash_words(texts: pa.Array, classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one entry more at the end)."""
    found = find_words(texts, classes)
    return found.hashes, found.at


def find_words(texts: pa.Array, classes: bytes) -> Words:
    """All words of ``texts``, separated as ``classes`` says.

    Null texts have no words.  Words that differ have different hashes, up to
    64-bit collisions.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes() if data is not None else b""
    none = Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int64), data)
    if not data:
        return none
    raw = np.frombuffer(data.translate(classes), np.uint8)
    offsets = offsets - offsets[0]
    inside = raw != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(raw)]
    first[heads] = inside[heads]  # a word ends where its text ends
    starts = np.flatnonzero(first)
    if not len(starts):
        return none
    hashes = hash_runs(raw, starts, np.append(starts[1:], len(raw)))
    return Words(hashes, np.searchsorted(starts, offsets), starts, data)


def hash_word(word: str, classes: bytes = ALPHANUMERIC) -> int:
    """The hash that ``hash_words`` gives a single word."""
    hashes, _ = hash_words(pa.array([word]), classes)
    if len(hashes) != 1:
        raise ValueError(f"not one word: {word!r}")
    return int(hashes[0])
