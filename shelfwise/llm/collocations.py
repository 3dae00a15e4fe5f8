"""Find phrases whose words stand together more often than chance, in each language.

Phrases are beginnings of suffixes: the words from one place on, up to the longest
phrase.  Suffixes are dealt to tasks in the order of their leading words, and each
task sorts its own by three-way partitioning, word by word.  A part of suffixes that
are equal so far is a phrase, and its size the phrase's count; parts that are too
small are given up with all that they hold.  Word pairs and triples that are rare in
the whole corpus are known from earlier passes over the texts; suffixes end before the
first of them, so most places of a common pair are dealt out as one row for each task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import byte_classes, find_words, mix, text_chunks
from shelfwise.session import ensure_checkpoint_dir

# Phrases never reach over these; blanks and tabs separate words.
BREAKS = b".,;:!?\n\v\f\r"
_SEPARATORS = BREAKS + b" \t"
_CLASSES = byte_classes(_SEPARATORS)
_BY_BLANK = byte_classes(b" ", lower=False)
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
UNKNOWN = "und"
# Suffixes that one task sorts, about 100 bytes each.
SUFFIXES_PER_TASK = 4_000_000
# Distinct words, pairs or suffixes that a task gathers before it passes them on.
SUMMED_AT_ONCE = 1_000_000
# Bytes of text whose words are handled together; each takes about 20 bytes of memory.
TEXT_AT_ONCE = 1 << 20
# Bits that say which word pairs are frequent, and as many for triples: 8 MB each, and 64 MB for each task that counts triples.
# Fewer let more rare ones pass, which costs time but changes no result.
PAIR_BITS = 26
_BITMAP = 1 << 15  # bits in one of Spark's bitmaps


class _Places:
    """The words of a batch of texts, with what follows each within its piece."""

    def __init__(self, batch: pa.RecordBatch):
        words = find_words(batch.column("text"), _CLASSES)
        langs = pc.fill_null(batch.column("lang"), UNKNOWN).dictionary_encode()
        self.langs, self.data, self.starts, self.hashes = langs.dictionary.to_pylist(), words.data, words.starts, words.hashes
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(words.at))
        own = np.array([int.from_bytes(lang.encode()[:7], "little") * 2 + len(lang) for lang in self.langs], np.uint64)
        self.seed = mix(own)[self.lang] if len(own) else own
        n = len(self.hashes)
        breaks = np.searchsorted(np.flatnonzero(_IS_BREAK[np.frombuffer(self.data, np.uint8)]), self.starts)
        self.goes_on = np.zeros(n, bool)  # the next word lies in the same piece
        self.goes_on[:-1] = breaks[1:] == breaks[:-1]
        heads = words.at[(words.at > 0) & (words.at <= n)]
        self.goes_on[heads - 1] = False
        follower = np.append(self.hashes[1:], np.uint64(0))[:n]
        self.pairs = mix(mix(self.hashes + self.seed) + follower)

    def triples(self, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where two pairs marked in ``often`` follow each other, and the hashes of their three words."""
        at = np.flatnonzero(often[:-1] & often[1:])
        return at, mix(self.pairs[at] + self.hashes[at + 2])

    def text(self, i: int, n_words: int = 1) -> str:
        end = self.starts[i + n_words] if i + n_words < len(self.starts) else len(self.data)
        return b" ".join(self.data[self.starts[i]:end].rstrip(_SEPARATORS).lower().split()).decode()


class _Sums:
    """Sums of numbers by 64-bit key, some with texts, of everything a task has seen since they were last taken."""

    def __init__(self):
        self.parts: list[tuple] = []
        self.size = 0

    def add(self, keys: np.ndarray, n: np.ndarray, *columns: pa.Array) -> None:
        self.parts.append((keys, n, columns))
        self.size += len(keys)

    def take(self) -> tuple[np.ndarray, list[pa.Array], np.ndarray]:
        """The distinct keys, their texts and their sums."""
        keys, n = (np.concatenate([p[k] for p in self.parts]) for k in (0, 1))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        columns = [pa.concat_arrays(c).take(pa.array(first)) for c in zip(*(p[2] for p in self.parts))]
        self.parts, self.size = [], 0
        return keys, columns, np.bincount(which, n, len(first)).astype(np.int64)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's words (with their text), of word pairs (by hash) and of all words (neither)."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("pair", pa.int64()), ("n", pa.int64())])
    words, pairs, totals = _Sums(), _Sums(), Counter()

    def summed() -> Iterator[pa.RecordBatch]:
        if words.size:
            _, (langs, texts), n = words.take()
            yield pa.record_batch([langs, texts, pa.nulls(len(n), pa.int64()), pa.array(n)], schema=schema)
        if pairs.size:
            keys, _, n = pairs.take()
            yield pa.record_batch([pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], schema=schema)

    for batch in text_chunks(batches, limit=TEXT_AT_ONCE):
        places = _Places(batch)
        keys, first, n = np.unique(mix(places.hashes ^ places.seed), return_index=True, return_counts=True)
        words.add(keys, n, pa.array([places.langs[i] for i in places.lang[first]], pa.string()), pa.array([places.text(i) for i in first], pa.string()))
        pairs.add(*np.unique(places.pairs[places.goes_on], return_counts=True))
        totals.update(dict(zip(places.langs, np.bincount(places.lang, minlength=len(places.langs)).tolist())))
        if words.size + pairs.size > SUMMED_AT_ONCE:
            yield from summed()
    yield from summed()
    yield pa.RecordBatch.from_pylist([{"lang": lang, "n": n} for lang, n in totals.items() if n], schema)


def _collect_bits(blocks: DataFrame, bits: int) -> np.ndarray:
    """The 2**bits bits of the rows (block, bitmap) in ``blocks``, as bytes."""
    out = np.zeros((max(1, (1 << bits) // _BITMAP), _BITMAP // 8), np.uint8)
    for block, bitmap in blocks.collect():
        out[block] = np.frombuffer(bitmap, np.uint8)
    return out.ravel()


def _pair_bits(pairs: DataFrame, bits: int) -> np.ndarray:
    """A bit for each hash of ``pairs``."""
    place = F.shiftrightunsigned("pair", 64 - bits)
    return _collect_bits(pairs.groupBy((place / _BITMAP).cast("int").alias("block")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bitmap")), bits)


def _place(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _marked(hashes: np.ndarray, marks: np.ndarray, bits: int) -> np.ndarray:
    place = _place(hashes, bits)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _triple_bits(rows: DataFrame, frequent: np.ndarray, least: int, bits: int) -> np.ndarray:
    """A bit for each hash of three words that may have ``least`` places; ``frequent`` marks the pairs that have.

    Triples whose hashes begin alike are counted together, so a few rare ones are
    marked too, but no frequent one is missed.  Counts stop at 255.
    """
    enough = min(least, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(max(1 << bits, _BITMAP), np.uint8)
        for batch in text_chunks(batches, limit=TEXT_AT_ONCE):
            places = _Places(batch)
            _, keys = places.triples(places.goes_on & _marked(places.pairs, frequent, bits))
            place, n = np.unique(_place(keys, bits), return_counts=True)
            seen[place] = np.minimum(seen[place] + n, 255)
        blocks = seen.reshape(-1, _BITMAP)
        filled = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch([pa.array(filled, pa.int32()), pa.array([zlib.compress(blocks[b], 1) for b in filled], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                own = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8).astype(np.uint16)
                total[block] = np.minimum(total[block] + own, 255) if block in total else own
        marks = [np.packbits(n >= enough, bitorder="little").tobytes() for n in total.values()]
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(marks, pa.binary())], names=["block", "bitmap"])

    return _collect_bits(rows.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "block int, bitmap binary"), bits)


def known_beginnings(rows: DataFrame, least: int) -> DataFrame:
    """Words and (by hash) word pairs with ``least`` places, and the number of all words of each language."""
    # The tasks have summed what they saw; summing it again before the shuffle would only take memory.
    return (rows.mapInArrow(_beginnings, "lang string, phrase string, pair long, n long").repartition("lang", "phrase", "pair")
            .groupBy("lang", "phrase", "pair").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | F.col("phrase").isNull() & F.col("pair").isNull()))


def frequent_suffixes(rows: DataFrame, pairs: DataFrame, least: int, longest: int, bits: int = PAIR_BITS) -> DataFrame:
    """Columns lang, phrase, n: what follows from each place of a frequent pair on, up to the first rare pair or triple.

    ``pairs`` has the hashes of the frequent pairs.  Equal suffixes are summed in each task.
    """
    frequent = _pair_bits(pairs, bits)
    triples = _triple_bits(rows, frequent, least, bits)

    def summed(sums: _Sums) -> pa.RecordBatch:
        _, columns, n = sums.take()
        return pa.record_batch([*columns, pa.array(n)], names=["lang", "phrase", "n"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums()
        for batch in text_chunks(batches, limit=TEXT_AT_ONCE):
            places = _Places(batch)
            often = places.goes_on & _marked(places.pairs, frequent, bits)
            # A frequent phrase holds frequent triples only, so a suffix may end before the first rare one.
            at, key = places.triples(often)
            goes_on = np.zeros(len(often) + longest, bool)
            goes_on[at[_marked(key, triples, bits)]] = True
            at, key = np.flatnonzero(often), places.pairs[often]
            length, open_ = np.full(len(at), 2), np.ones(len(at), bool)
            hashes = np.append(places.hashes, np.zeros(longest, np.uint64))
            for k in range(2, longest):
                open_ &= goes_on[at + k - 2]
                length += open_
                key = np.where(open_, mix(key + hashes[at + k]), key)
            key, first, n = np.unique(key, return_index=True, return_counts=True)
            sums.add(key, n, pa.array([places.langs[i] for i in places.lang[at[first]]], pa.string()),
                     pa.array([places.text(i, k) for i, k in zip(at[first], length[first])], pa.string()))
            if sums.size > SUMMED_AT_ONCE:
                yield summed(sums)
        if sums.size:
            yield summed(sums)

    return rows.mapInArrow(suffixes, "lang string, phrase string, n long")


def frequent_beginnings(columns: np.ndarray, counts: np.ndarray, edge: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Three-way partitioning of the suffixes ``columns[:, i]``, which stand for ``counts[i]`` places each.

    Yields (a suffix, number of columns, places) for each beginning that has
    ``least`` places.  Those of suffixes marked in ``edge`` come with any number
    of places, as other tasks may hold more of them.  A zero ends a suffix early.
    """
    stack = [(np.arange(len(counts)), 0)]
    while stack:
        own, depth = stack.pop()
        if not len(own) or counts[own].sum() < least and not edge[own].any():
            continue
        words = columns[depth][own]
        pivot = words[len(words) // 2]
        equal = own[words == pivot]
        stack += [(own[words < pivot], depth), (own[words > pivot], depth)]
        size = counts[equal].sum()
        if (pivot != 0 or depth == 0) and (size >= least or edge[equal].any()):
            yield int(equal[0]), depth + 1, int(size)
            if depth + 1 < len(columns):
                stack.append((equal, depth + 1))


def _edge(langs: np.ndarray, phrases: pa.Array) -> np.ndarray:
    """Marks the first and the last suffix in the order of language and text.

    Where one holds a control character, which sorts below a blank, other
    suffixes may begin with the part before it and lie on both sides.
    """
    out = np.zeros(len(langs), bool)
    for lang, side in ((langs.min(), "min"), (langs.max(), "max")):
        own = langs == lang
        last = pc.min_max(phrases.filter(pa.array(own)))[side].as_py()
        for begin in [last, *(last[:m.start()] for m in re.finditer("[\0-\x1f]", last))]:
            out |= own & pc.or_(pc.equal(phrases, begin), pc.starts_with(phrases, f"{begin} ")).to_numpy(zero_copy_only=False)
    return out


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, lang_col: str = "lang", text_col: str = "text",
                  suffixes_per_task: int = SUFFIXES_PER_TASK, pair_bits: int = PAIR_BITS) -> DataFrame:
    """Columns lang, phrase, words, n: each language's phrases of up to ``longest`` words with ``least`` places.

    The row with a null phrase has the number of all words of its language.
    Counts are exact, overlaps included.  A-Z are lower-cased; words are joined by
    one blank.  Null texts have no words, and a null language is ``und``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    known = known_beginnings(rows, least).checkpoint()
    pairs = known.where("pair is not null")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own).combine_chunks()
        phrases = pa.concat_arrays(table["phrase"].chunks)
        langs, lang = np.unique(table["lang"].to_numpy(), return_inverse=True)
        words = find_words(phrases, _BY_BLANK)
        place = words.at[:-1] + np.arange(longest)[:, None]
        columns = np.where(place < words.at[1:], np.append(words.hashes, np.zeros(longest, np.uint64))[place], np.uint64(0))
        found = [f for f in frequent_beginnings(np.vstack([lang.astype(np.uint64), columns]), table["n"].to_numpy(), _edge(lang, phrases), least) if f[1] > 2]
        for k in range(0, len(found), 100_000):
            which, lengths, sizes = np.array(found[k:k + 100_000]).T
            texts = [" ".join(t.split(" ")[:n - 1]) for t, n in zip(phrases.take(pa.array(which)).to_pylist(), lengths)]
            yield pa.record_batch([pa.array(langs[lang[which]], pa.string()), pa.array(texts, pa.string()), pa.array(lengths - 1), pa.array(sizes)],
                                  names=["lang", "phrase", "words", "n"])

    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (pairs.agg(F.sum("n")).first()[0] or 0) // suffixes_per_task)
    # Dealing by range reads its input twice; stored, the texts are searched only once.
    found = (frequent_suffixes(rows, pairs, least, longest, pair_bits).checkpoint().repartitionByRange(tasks, "lang", "phrase")
             .mapInArrow(sort, "lang string, phrase string, words long, n long")
             .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return known.where("pair is null").select("lang", "phrase", F.lit(1).cast("long").alias("words"), "n").union(found)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, lang_col: str = "lang", text_col: str = "text", **sizes: int) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts attract each other.

    A phrase with a places is cut after each of its words.  A cut into parts with
    l and r places scores floor(1000 * a * n / (l * r)), n being all words of the
    language, and the lowest-scoring cut counts, the earliest of several.  Phrases
    that hardly ever stand outside one longer frequent phrase are left out.
    Returns lang, rank, phrase, a, l, r, n, score; ties go to the larger a, then
    to the smaller phrase.  An empty table gives no rows; other columns are ignored.
    """
    counts = count_phrases(docs, least, longest, lang_col, text_col, **sizes).checkpoint()
    totals = F.broadcast(counts.where("phrase is null").select("lang", F.col("n").alias("total")))  # a row for each language
    phrases = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    part = lambda start, length: F.concat_ws(" ", F.slice("split", start, length))
    # Every shorter run of words in a phrase, with the phrase's count.
    inner = (phrases.where("words > 2").select("lang", "split", "words", F.col("n").alias("outer_n"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", part(F.col("start").cast("int"), F.col("length").cast("int")).alias("phrase")).agg(F.max("outer_n").alias("outer_n")))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where("outer_n is null or outer_n < n")
    cuts = kept.select("lang", "phrase", "split", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("head"), part(F.col("cut") + 1, F.col("words").cast("int")).alias("tail"))
    sized = counts.where("phrase is not null")
    cuts = (cuts.join(sized.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(sized.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(totals, "lang"))
    product = lambda *factors: " * ".join(f"cast({f} as decimal(16,0))" for f in factors)  # may exceed 64 bits
    scored = cuts.withColumn("score", F.expr(f"({product('a', 'total')} * cast(1000 as decimal(4,0))) div ({product('l', 'r')})"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("lowest")).select("lang", "phrase", "lowest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
