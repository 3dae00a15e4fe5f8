"""Exact Jaccard join of documents on their word n-grams.

Two documents link when their sets of distinct word n-grams overlap by at least
the threshold.  The join finds every link between different sets and returns,
per document, the connected component it belongs to.

How it works:

1. Documents become sets of 64-bit n-gram hashes.  Equal sets are one set from here on.
2. The frequency of every n-gram over all sets orders n-grams from rare to frequent.
   A set can only link with sets that share one of its first ``n - ceil(t n) + 1`` n-grams,
   so a set whose first n-grams occur nowhere else is finished.
3. The others form index lists, one per n-gram.  Lists with the same members count once.
   Each list's extreme members are compared with the rest first; members that turn out
   to be connected need no further comparison with each other.
4. In lists that are still split, blocks of members whose size and position rule out the
   overlap are skipped, and a set's overlaps are derived from those of a similar set that
   has been computed, by the n-grams in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.links import connected_components
from shelfwise.llm.words import SPACED, hash_words, mix, text_chunks
from shelfwise.session import ensure_checkpoint_dir, scratch_path

# N-grams that one task counts at a time, about 60 bytes each while they are sorted.
GRAMS_PER_PART = 1_000_000
# Members of an index list that one task compares at a time.
LIST_BLOCK = 4096


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, concatenated, and where each text's begin.

    A text with fewer than ``words`` words has its whole sequence as one n-gram.
    """
    hashes, at = hash_words(texts, SPACED)
    counts = np.diff(at)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        grams[:len(hashes) - k] += hashes[k:] * factors[k]
    mix_with = np.uint64(words)
    grams = mix(grams + mix_with)
    out, sizes = [], np.zeros(len(counts), np.int64)
    for i in np.flatnonzero(counts):
        if counts[i] >= words:
            own = np.unique(grams[at[i]:at[i + 1] - words + 1])
        else:
            own = mix((hashes[at[i]:at[i + 1]] * factors[:counts[i]]).sum(keepdims=True) + np.uint64(counts[i]))
        out.append(own)
        sizes[i] = len(own)
    return np.concatenate(out) if out else grams[:0], np.append(0, np.cumsum(sizes))


def _set_ids(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its members; 0 for empty sets."""
    sums = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D))))
    sizes = np.diff(at)
    return np.where(sizes > 0, mix(sums[at[1:]] - sums[at[:-1]] + sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _blob_rows(part: np.ndarray, ids: np.ndarray, sizes: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per part: its distinct runs of (id, size) and the values of each column as bytes."""
    order = np.argsort(part, kind="stable")
    part, ids, sizes, columns = part[order], ids[order], sizes[order], [c[order] for c in columns]
    new_part = np.append(True, part[1:] != part[:-1])
    runs = np.flatnonzero(new_part | np.append(True, ids[1:] != ids[:-1]))
    lengths = np.diff(np.append(runs, len(part))).astype(np.uint32)
    begins = np.flatnonzero(new_part)
    run_at = np.append(np.searchsorted(runs, begins), len(runs))
    at = np.append(begins, len(part))
    cut = lambda values, cuts: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.record_batch(
        [pa.array(part[begins].astype(np.int32)), cut(ids[runs], run_at), cut(sizes[runs].astype(np.uint32), run_at),
         cut(lengths, run_at), *(cut(c, at) for c in columns)],
        names=["part", "ids", "sizes", "lengths", *("grams", "counts")[:len(columns)]])


def _read_blobs(table: pa.Table, *dtypes) -> tuple[np.ndarray, ...]:
    """Per value: set id, set size and each column, from rows that ``_blob_rows`` made."""
    join = lambda name, dtype: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)
    lengths = join("lengths", np.uint32)
    return (np.repeat(join("ids", np.int64), lengths), np.repeat(join("sizes", np.uint32), lengths),
            *(join(name, dtype) for name, dtype in zip(("grams", "counts"), dtypes)))


def _part_of(x: np.ndarray, parts: int) -> np.ndarray:
    return ((x.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts < 65536 else np.int64)


def _prefix(sizes, percent: int):
    """How many of a set's rarest n-grams can meet those of a partner: n - ceil(percent n / 100) + 1."""
    return sizes - (percent * sizes + 99) // 100 + 1


def _linked(common, a, b, percent: int):
    return 100 * common >= percent * (a + b - common)


def local_links(ids: np.ndarray, roots: np.ndarray, sizes: np.ndarray, reach: np.ndarray,
                grams: np.ndarray, at: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the given sets into their true components.

    ``roots`` tells which sets are known to be connected; ``reach`` bounds the
    overlap a set can have through the shared index list (its size less the
    position of the list's n-gram).
    """
    n = len(ids)
    order = np.lexsort((reach, sizes))
    _, component = np.unique(roots, return_inverse=True)
    if component.max(initial=0) == 0:
        return []
    # Blocks of members of similar size and position, with their bounds.
    blocks = [order[i:i + 64] for i in range(0, n, 64)]
    low, high = np.array([sizes[b].min() for b in blocks]), np.array([sizes[b].max() for b in blocks])
    far = np.array([reach[b].max() for b in blocks])
    owner = np.repeat(np.arange(n), np.diff(at))
    by_gram = np.argsort(grams, kind="stable")
    sorted_grams, postings = grams[by_gram], owner[by_gram]

    def overlaps(own: np.ndarray) -> np.ndarray:
        a, b = np.searchsorted(sorted_grams, own, "left"), np.searchsorted(sorted_grams, own, "right")
        length = b - a
        if not length.sum():
            return np.zeros(n, np.int64)
        where = np.repeat(a - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
        return np.bincount(postings[where], minlength=n)

    links, done = [], []  # done: sets with computed overlaps, latest last
    # Members of one component need no look of their own.  It stays the same one through all
    # merges: sets skipped for different components could miss a link between them.
    skipped = np.bincount(component).argmax()
    for x in order:
        if component[x] == skipped:
            continue
        need = -(-percent * (sizes[x] + low) // (100 + percent))
        alive = (percent * low <= 100 * sizes[x]) & (100 * high >= percent * sizes[x]) & (np.minimum(reach[x], far) >= need)
        if not alive.any():
            continue
        rest = np.concatenate([blocks[i] for i in np.flatnonzero(alive)])
        if not (component[rest] != component[x]).any():
            continue
        own = grams[at[x]:at[x + 1]]
        near = max(done, key=lambda d: d[1][x], default=None)
        if near is not None and 2 * near[1][x] > max(len(own), len(near[2])):
            base, counts, other = near
            counts = counts - overlaps(np.setdiff1d(other, own, True)) + overlaps(np.setdiff1d(own, other, True))
        else:
            counts = overlaps(own)
        done = [*done[-15:], (x, counts, own)]
        partners = np.flatnonzero(_linked(counts, sizes[x], sizes, percent) & (component != component[x]))
        for c in np.unique(component[partners]):
            links.append((int(ids[x]), int(ids[partners[component[partners] == c][0]])))
            component[component == c] = component[x]
            if c == skipped:
                skipped = component[x]
    return links


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 75) -> DataFrame:
    """Component of every document under "n-gram Jaccard similarity of at least ``percent`` %".

    Returns ``id_col``, n_shingles (size of the set) and component_id (the
    smallest id reachable by links, itself included), one row per input row.
    Null and empty texts have an empty set and link with nothing.  A repeated
    row is a document with an equal set; a null id is never a component's id
    unless all its members have none.  Other columns are ignored.

    Ends with joins on small rows; texts are read twice and never shuffled.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            grams, at = ngram_sets(batch.column("text"), words)
            yield pa.record_batch([batch.column("doc"), pa.array(np.diff(at)), pa.array(_set_ids(grams, at))],
                                  names=["doc", "n", "set_id"])

    kind = texts.schema["doc"].dataType.simpleString()
    sets = texts.mapInArrow(describe, f"doc {kind}, n long, set_id long").checkpoint()
    total = sets.agg(F.sum("n")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GRAMS_PER_PART))
    shared = _shared_grams(texts.select("text"), words, percent, parts)
    path = scratch_path(spark, "ngram-sets")
    shared.write.parquet(path)
    labels = _set_components(spark.read.parquet(path), percent)

    # Back to documents: a component's id is its smallest document id.
    found = sets.join(labels.toDF("set_id", "root"), "set_id", "left").select(
        "doc", "n", F.when(F.col("n") > 0, F.coalesce("root", "set_id")).alias("root"))
    smallest = found.where("root is not null").groupBy("root").agg(F.min("doc").alias("smallest"), F.count("*").alias("members"))
    return found.join(smallest.where("members > 1"), "root", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc").alias("component_id"))


def _shared_grams(texts: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """Sets that may have partners, with those n-grams that other sets have too, rare ones first.

    Columns: set_id, n (size), alone (n-grams that no other set has), grams.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            grams, at = ngram_sets(batch.column("text"), words)
            ids, sizes = _set_ids(grams, at), np.diff(at)
            _, first = np.unique(ids, return_index=True)
            keep = np.zeros(len(ids), bool)
            keep[first] = True  # equal sets of a chunk are sent once
            keep = np.repeat(keep, sizes)
            if keep.any():
                grams = grams[keep]
                yield _blob_rows(_part_of(grams, parts), np.repeat(ids, sizes)[keep], np.repeat(sizes, sizes)[keep], [grams])

    def count(table: pa.Table) -> pa.Table:
        ids, sizes, grams = _read_blobs(table, np.uint64)
        order = np.argsort(grams)
        same = np.diff(grams[order]) == 0
        several = order[np.append(same, False) | np.append(False, same)]
        ids, sizes, grams = ids[several], sizes[several], grams[several]
        order = np.lexsort((ids, grams))
        ids, sizes, grams = ids[order], sizes[order], grams[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (grams[1:] != grams[:-1]))[:len(ids)]  # a set may come from several chunks
        ids, sizes, grams = ids[new], sizes[new], grams[new]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        counts = np.diff(np.append(starts, len(grams)))
        counts = np.repeat(counts, counts)
        shared = counts > 1
        if not shared.any():
            return blob_schema.empty_table()
        ids, sizes, grams, counts = ids[shared], sizes[shared], grams[shared], counts[shared].astype(np.uint32)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        return pa.Table.from_batches([_blob_rows(_part_of(ids, parts), ids, sizes[order], [grams[order], counts[order]])])

    def gather(table: pa.Table) -> pa.Table:
        ids, sizes, grams, counts = _read_blobs(table, np.uint64, np.uint32)
        order = np.lexsort((grams, counts, ids))
        ids, sizes, grams = ids[order], sizes[order].astype(np.int64), grams[order].view(np.int64)
        at = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids))
        n, known = sizes[at[:-1]], np.diff(at)
        keep = n - known < _prefix(n, percent)
        grams = grams[np.repeat(keep, known)]
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(known[keep])).astype(np.int32)), pa.array(grams))
        return pa.table([pa.array(ids[at[:-1]][keep]), pa.array(n[keep]), pa.array((n - known)[keep]), lists],
                        names=["set_id", "n", "alone", "grams"])

    blob_schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("ids", "sizes", "lengths", "grams", "counts"))])
    blobs = "part int, ids binary, sizes binary, lengths binary, grams binary"
    return (texts.mapInArrow(spread, blobs)
            .groupBy("part").applyInArrow(count, f"{blobs}, counts binary")
            .groupBy("part").applyInArrow(gather, "set_id long, n long, alone long, grams array<long>"))


def _set_components(sets: DataFrame, percent: int) -> DataFrame:
    """Columns node, root for every set that links with another."""
    prefix = F.expr(f"n - (({percent} * n + 99) div 100) + 1 - alone")
    entries = sets.select("set_id", "n", "alone", F.posexplode(F.slice("grams", F.lit(1), prefix.cast("int"))).alias("pos", "gram")).select(
        "set_id", "n", "gram", (F.col("n") - F.col("alone") - F.col("pos")).alias("reach"))
    # Near copies share many lists with the same members.  One of each kind is enough: that
    # of the n-gram which comes first in all of them, as it has the furthest reach.
    lists = (entries.groupBy("gram").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("who"),
                                         F.min("set_id").alias("lo"), F.max("set_id").alias("hi"),
                                         F.min_by("reach", "set_id").alias("reach"))
             .where("members > 1").groupBy("members", "who", "lo", "hi").agg(F.max_by("gram", "reach").alias("gram")))
    entries = entries.join(lists, "gram").checkpoint()

    pairs = (entries.select("set_id", F.explode(F.array("lo", "hi")).alias("other")).where("set_id <> other")
             .select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct())
    left, right = sets.select(F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("grams").alias("ga")), sets.select(
        F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("grams").alias("gb"))
    common = F.size(F.array_intersect("ga", "gb"))
    edges = (pairs.join(left, "a").join(right, "b").where(_linked(common, F.col("na"), F.col("nb"), percent)).select("a", "b"))
    labels = connected_components(edges)

    rest = entries.join(labels.toDF("set_id", "root"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    split = rest.groupBy("gram").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 <> r1").select("gram")
    more = connected_components(_list_links(_merged_lists(rest.join(split, "gram").checkpoint()), sets, percent))
    more = more.toDF("root", "top")
    return (labels.join(more, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
            .union(more.join(labels.select(F.col("node").alias("root")), "root", "left_anti")))


def _merged_lists(entries: DataFrame) -> DataFrame:
    """Lists that share members, directly or through others, as one list if it fits a task.

    So the sets of a group of near copies meet once, not in each of their lists.
    A merged list is named by one of its sets; a set's reach in it is its furthest.
    """
    region = connected_components(entries.select(F.col("set_id").alias("a"), F.col("lo").alias("b")))
    members = entries.join(region.toDF("set_id", "region"), "set_id")
    merged = members.groupBy("region", "set_id", "n", "root").agg(F.max("reach").alias("reach"))
    fits = merged.groupBy("region").count().where(F.col("count") <= LIST_BLOCK).select("region")
    columns = ["set_id", "n", "reach", "root"]
    return merged.join(fits, "region").select(F.col("region").alias("gram"), *columns).union(
        members.join(fits, "region", "left_anti").select("gram", *columns))


def _list_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that index lists still hold apart.

    A list that is too long for a task is cut by size class: classes are so wide
    that partners lie in the same or the next one, so each task gets one class
    with the next.  Longer pieces are cut again into blocks, one task for each
    two blocks.
    """
    width = 1.000001 * 100 / percent  # a little wider, so that rounding cannot part partners by two classes
    entries = entries.withColumn("size_class", F.floor(F.log(width, "n")).cast("int"))
    long = entries.groupBy("gram").count().where(F.col("count") > LIST_BLOCK).select("gram", F.lit(True).alias("long"))
    classes = F.when(F.col("long"), F.array(F.col("size_class"), F.col("size_class") - 1)).otherwise(F.array(F.lit(-1)))
    pieces = entries.join(long, "gram", "left").select("gram", "set_id", "n", "reach", "root", F.explode(classes).alias("piece"))
    sizes = pieces.groupBy("gram", "piece").agg(F.count("*").alias("held"), F.min("root").alias("r0"), F.max("root").alias("r1")).where(
        "r0 <> r1").select("gram", "piece", F.ceil(F.col("held") / LIST_BLOCK).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("cuts")).cast("int")
    cut = pieces.join(sizes, ["gram", "piece"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    cut = cut.select("gram", "piece", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "reach", "root")

    def compare(table: pa.Table) -> pa.Table:
        col = lambda name: table.column(name).to_numpy()
        lists = table.column("grams").combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
        grams = lists.flatten().to_numpy()
        at = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        links = local_links(col("set_id"), col("root"), col("n"), col("reach"), grams, at, percent)
        root = dict(zip(col("set_id").tolist(), col("root").tolist()))
        return pa.table([pa.array([root[a] for a, _ in links], pa.int64()), pa.array([root[b] for _, b in links], pa.int64())], names=["a", "b"])

    return (cut.join(sets.select("set_id", "n", "grams"), "set_id")
            .groupBy("gram", "piece", "i", "j").applyInArrow(compare, "a long, b long"))
