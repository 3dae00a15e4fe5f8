"""Find credentials in texts, also behind layers of encoding.

Each text is searched for assigned passwords and keys, cloud access keys and long
hexadecimal strings.  Then its escaped, base64 and compressed parts are decoded,
searched again and decoded further, until nothing new appears.  What is found in a
decoded part is reported where that part stands in the original text.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import codecs
import itertools
import re
import zlib
from collections.abc import Generator, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import text_chunks

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")

# Starts only where a run without spaces starts, so that a long run is read once.
_ESCAPED = re.compile(r"(?<!\S)\S*?(?:%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})\S*")
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")

# Runs that can only be in a text if these strings are in its classes of bytes.
_HEX_CLASS = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
_BASE64_CLASS = bytes(120 if chr(c).isalnum() and c < 128 or chr(c) in "+/_-" else 32 for c in range(256))
# What follows a percent sign or a backslash that an escape stood for, if the two make another escape.
_NESTED = {"%": re.compile(r"([0-7][0-9A-Fa-f])"), "\\": re.compile(r"u(00[0-7][0-9A-Fa-f])|x([0-7][0-9A-Fa-f])")}
# Compressed parts are unpacked and searched this many bytes at a time; windows share at least OVERLAP bytes.
WINDOW, OVERLAP = 16 << 20, 1 << 20


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def plain_secrets(text: str, data: bytes | None = None) -> list[Span]:
    """Secrets that stand in the text itself, by start and then kind; places count characters."""
    found = []
    if "=" in text or ":" in text:
        found += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"x" * 32 in (text.encode("utf-8", "surrogatepass") if data is None else data).translate(_HEX_CLASS):
        found += [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


class _Layer(NamedTuple):
    text: str
    outer: _Layer | None = None  # the layer that this one was decoded from
    starts: list[int] = []  # where the pieces of this text begin
    pieces: list[tuple[int, int, int]] = []  # each piece's place in the outer text, and characters there for each one here; 0: all for each
    joined: bool = False  # decoded from several lines together, or from a part of such a text

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where these characters stand in the original text."""
        layer = self
        while layer.outer is not None:
            start, end = layer._outside(start)[0], layer._outside(end - 1)[1]
            layer = layer.outer
        return start, end

    def _outside(self, at: int) -> tuple[int, int]:
        i = bisect.bisect_right(self.starts, at) - 1
        start, end, width = self.pieces[i]
        start += (at - self.starts[i]) * width
        return start, start + width if width else end


def _layer(outer: _Layer, parts: list[tuple[str, int, int, int]], joined: bool = False) -> _Layer:
    parts = [p for p in parts if p[0]]
    starts = [0, *itertools.accumulate(len(p[0]) for p in parts)][:len(parts)]
    return _Layer("".join(p[0] for p in parts), outer, starts, [p[1:] for p in parts], joined or outer.joined)


def _unescape(layer: _Layer, start: int, end: int) -> _Layer:
    """The part with percent, ``\\u`` and ``\\x`` escapes resolved.

    An escape may stand for a sign that begins another one, as in ``%252541``; such
    a chain is followed to its end at once, however long it is.
    """
    text, parts, at = layer.text, [], start
    while m := _ESCAPE.search(text, at, end):
        parts.append((text[at:m.start()], at, m.start(), 1))
        if m[0][0] == "%":
            plain, width = binascii.unhexlify(m[0].replace("%", "")).decode("utf-8", "replace"), 3
        else:
            plain, width = chr(int(m[0][2:], 16)), len(m[0])
        at, last = m.end(), plain[-1:]
        while last in _NESTED and (inner := _NESTED[last].match(text, at, end)):
            last, at = chr(int(inner[inner.lastindex], 16)), inner.end()
        one_each = len(plain) * width == len(m[0])
        if at > m.end():
            parts.append((plain[:-1], m.start(), m.end() - width, width if one_each else 0))
            parts.append((last, m.end() - width, at, 0))
        else:
            parts.append((plain, *m.span(), width if one_each else 0))
    return _layer(layer, [*parts, (text[at:end], at, end, 1)])


def _unescaped(layer: _Layer) -> Iterator[_Layer]:
    """The whole text without escapes, and each run that had some: words before a run can hide the name it begins with."""
    if ("%" in layer.text or "\\" in layer.text) and _ESCAPE.search(layer.text):
        yield _unescape(layer, 0, len(layer.text))
        for m in _ESCAPED.finditer(layer.text):
            yield _unescape(layer, *m.span())


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2]) % 31 == 0


def _inflate(blocks: Iterable[bytes]) -> Generator[bytes, None, int]:
    """Unpacks joined compressed parts block by block; returns how many of the given bytes they took."""
    unpacker, used = None, 0
    for rest in blocks:
        while rest:
            if unpacker is None:
                if not _is_packed(rest):
                    return used
                unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
            try:
                out = unpacker.decompress(rest, WINDOW)
            except zlib.error:
                return used
            after = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
            used, rest = used + len(rest) - len(after), after
            if out:
                yield out
            if unpacker.eof:
                unpacker = None
    return used


def _packed_length(data: bytes) -> int:
    """How many bytes at the beginning are compressed; 0 if there is nothing to unpack."""
    unpacked, found = _inflate([data]), False
    while True:
        try:
            found = bool(next(unpacked)) or found
        except StopIteration as end:
            return end.value if found else 0


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The bytes, unpacked as often as needed, in windows that begin before a run that the last one cut off."""
    blocks: Iterator[bytes] = iter([data])
    first, known = next(blocks), set()
    while _is_packed(first) and first not in known:  # a part may unpack to itself
        known.add(first)
        inner = _inflate(itertools.chain([first], blocks))
        if not (begin := next(inner, b"")):
            break
        first, blocks = begin, inner
    window = first
    for block in blocks:
        if len(window) >= WINDOW:
            yield window
            run = max(window.rfind(space) for space in (b" ", b"\n", b"\t"))
            window = window[max(0, min(run, len(window) - OVERLAP) if run > 0 else len(window) - OVERLAP) & ~1:]
        window += block
    yield window


def _wrapped(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of the lines that may be one base64 part: each run alone, and lines of one width with the shorter last one.

    The line before them is tried as their first one too, as other text may share that line.
    """
    done = 0
    for m in _BASE64.finditer(text):
        yield [m.span()]
        if m.start() < done:
            continue
        lines = [m.span()]
        while lines[-1][1] - lines[-1][0] >= 16 and text[lines[-1][1] - 1] != "=" and (after := _NEXT_LINE.match(text, lines[-1][1])):
            lines.append(after.span(1))
        done = lines[-1][1]
        widths, i = [end - start for start, end in lines], 0
        while i < len(lines):
            j = next((j for j in range(i, len(lines)) if widths[j] != widths[i]), len(lines))
            last = j + 1 if j < len(lines) and widths[j] < widths[i] else j
            if last - i > 1:
                yield lines[i:last]
            if i:
                yield lines[i - 1:last]
            i = j


def _decoded(layer: _Layer) -> Iterator[_Layer]:
    """Texts of the base64 parts.  Bytes that are no text are replaced, as a secret may stand between them."""
    for lines in _wrapped(layer.text):
        runs = [layer.text[start:end].rstrip("=").translate({45: "+", 95: "/"}) for start, end in lines]
        body = "".join(runs)
        body = body[:len(body) - (len(body) % 4 == 1)]
        packed = base64.b64decode(body + "=" * (-len(body) % 4))
        ends = [n * 3 // 4 for n in itertools.accumulate(map(len, runs))]
        if used := _packed_length(packed):
            last = min(bisect.bisect_left(ends, used), len(lines) - 1)
            texts = ([(window, lines[0][0], lines[last][1])] for window in _unpacked(packed))
        else:
            texts = iter([[(packed[a:b], *line) for a, b, line in zip([0, *ends], [*ends[:-1], len(packed)], lines)]])
        for pieces in texts:
            for encoding in ("utf-8", "utf-16-le", "utf-16-be") if any(b"\0" in p[0] for p in pieces) else ("utf-8",):  # Latin letters in UTF-16 have zero bytes
                decoder = codecs.getincrementaldecoder(encoding)("replace")
                yield _layer(layer, [(decoder.decode(part, i == len(pieces)), start, end, 0) for i, (part, start, end) in enumerate(pieces, 1)],
                             len(lines) > 1)


def _without_pieces(found: set[Span], joined: set[Span]) -> set[Span]:
    """The spans that do not lie inside a longer one of their kind that was read from joined lines."""
    out = set(found)
    for kind in {s.kind for s in joined}:
        around = sorted((s for s in joined if s.kind == kind), key=lambda s: (s.start, -s.end))
        begins, reach = [s.start for s in around], list(itertools.accumulate((s.end for s in around), max))
        for s in found:
            if s.kind == kind:
                before = bisect.bisect_left(begins, s.start)  # joined spans that begin earlier
                same = before < len(begins) and begins[before] == s.start and around[before].end > s.end
                if same or before and reach[before - 1] >= s.end:
                    out.discard(s)
    return out


def hidden_secrets(text: str, data: bytes | None = None) -> list[Span]:
    """Secrets in decoded parts of the text, placed where the encoded part stands."""
    data = text.encode("utf-8", "surrogatepass") if data is None else data
    if "%" not in text and "\\" not in text and b"x" * 16 not in data.translate(_BASE64_CLASS):
        return []
    found, joined, seen, work = set(), set(), {(text, (0, len(text)))}, [_Layer(text)]
    while work:
        layer = work.pop()
        if layer.outer is not None:
            spans = {Span(*layer.place(s.start, s.end), s.kind) for s in plain_secrets(layer.text)}
            found |= spans
            joined |= spans if layer.joined else set()
        for part in itertools.chain(_unescaped(layer), _decoded(layer)):
            if not part.text or part.text == layer.text:  # a part that decodes to itself ends here
                continue
            key = part.text, part.place(0, len(part.text)), part.joined
            if key not in seen:
                seen.add(key)
                work.append(part)
    # What one line shows of a secret that goes on in the next is no secret of its own.
    found = _without_pieces(found, joined)
    # One secret may be reached through an encoded part and through a longer one around it.
    shortest = {(s.start, s.kind): s for s in sorted(found, key=lambda s: -s.end)}
    return sorted(shortest.values(), key=_place)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every text.

    Returns ``id_col`` and spans, an array of (kind, start, end, is_plain) by
    start and kind; places count characters, end is exclusive, and is_plain
    tells secrets that stand in the text from those in its encoded parts.  One
    row per input row; null and empty texts have no spans.  Other columns are
    ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                data = text.encode("utf-8", "surrogatepass")
                plain = plain_secrets(text, data)
                spans = [(s, True) for s in plain] + [(s, False) for s in hidden_secrets(text, data) if s not in plain]
                rows.append([{"kind": s.kind, "start": s.start, "end": s.end, "is_plain": p} for s, p in sorted(spans, key=lambda x: _place(x[0]))])
            yield pa.record_batch([batch.column("doc"), pa.array(rows, spans_type)], names=["doc", "spans"])

    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("is_plain", pa.bool_())]))
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc {kind}, spans array<struct<kind:string,start:bigint,end:bigint,is_plain:boolean>>").withColumnRenamed("doc", id_col)


def secret_digest(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per text: plain secrets by kind, a hash of their places, and all places as text."""
    plain = F.filter("spans", lambda s: s["is_plain"])
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.filter(plain, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return scanned.select(id_col, *counts, F.sha2(said(plain), 256).alias("base_sha256"), said(F.col("spans")).alias("spans"))
