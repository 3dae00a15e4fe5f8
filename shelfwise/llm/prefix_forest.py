"""Nearest neighbours by inner product with a forest of hash prefixes.

Every tree describes a vector by a long string of bits, each bit telling on which
side of a random plane the vector lies, and keeps the strings sorted.  A query
starts in every tree at the longest prefix it shares with any entry and shortens
the prefixes of all trees together, bit by bit, until enough candidates are found.
Candidates are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

BITS = 32
# Vectors and queries that one task holds at a time.
SHARD = 16_384
QUERY_BLOCK = 4_096


class PrefixForest:
    """Trees over the rows of ``vectors``; the same seed gives the same planes everywhere."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 29):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(norms.max(initial=0.0))
        # One more component makes all vectors equally long, so that the angle orders them as the inner product does.
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - norms, 0))])
        self.planes = np.random.default_rng(seed).normal(size=(trees, lifted.shape[1], BITS))
        self.orders, self.strings = [], []
        for planes in self.planes:
            strings = self._bits(lifted, planes)
            order = np.argsort(strings)
            self.orders.append(order)
            self.strings.append(strings[order])

    @staticmethod
    def _bits(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((vectors @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])).astype(np.int64)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the rows that its trees give: at least ``wanted`` entries, counting repeats, or all."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        trees, n = len(self.orders), len(self.vectors)
        low, high = np.zeros((trees, len(queries)), np.int64), np.full((trees, len(queries)), n)
        strings = [self._bits(lifted, planes) for planes in self.planes]
        open_, level = np.arange(len(queries)), BITS
        while len(open_) and level > 0:
            step = BITS - level
            before = low[:, open_], high[:, open_]
            for t in range(trees):
                prefix = strings[t][open_] >> step
                low[t, open_] = np.searchsorted(self.strings[t], prefix << step)
                high[t, open_] = np.searchsorted(self.strings[t], (prefix + 1) << step)
            if step:  # of the trees, only as many go up to this level as it takes
                longer, now = before[1] - before[0], (high - low)[:, open_]
                total = longer.sum(axis=0) + np.cumsum(now - longer, axis=0) - (now - longer)
                stay = total >= wanted
                low[:, open_], high[:, open_] = np.where(stay, before[0], low[:, open_]), np.where(stay, before[1], high[:, open_])
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            level -= 1
        low[:, open_], high[:, open_] = 0, n
        for q in range(len(queries)):
            found = np.zeros(n, bool)
            for order, a, b in zip(self.orders, low[:, q], high[:, q]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = 32, effort: float = 1.2) -> DataFrame:
    """The ``k`` nearest other rows found for each row that ``is_query`` selects.

    Returns query_id, rank (from 1), the neighbour's ``id_col`` and score (the
    inner product in double precision); ties go to the smaller id.  Vectors
    that are null, all zero, hold null or non-finite components, or differ in
    length from the most common one take no part.  Rows with equal vectors are
    all found.  Other columns are ignored.

    ``effort`` times the number of vectors is how many tree entries each query
    looks at; more finds more of the true neighbours.  Equal vectors are indexed
    once with their ``k + 1`` smallest ids, as no query can return more of them.
    Every query block meets every shard of vectors in a task of its own.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(_usable(F.col("v")) & F.col("id").isNotNull())
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    kind = rows.schema["id"].dataType.simpleString()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    rows = rows.where(F.size("v") == lengths[0].d).withColumn("key", F.sha2(F.array_join("v", ","), 256))

    copies = Window.partitionBy("key").orderBy("id")
    ids = (rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
           .groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = rows.where("asks").select("key", F.col("id").alias("query_id")).distinct()
    distinct = rows.groupBy("key").agg(F.first("v").alias("v"), F.max("asks").alias("asks")).checkpoint()
    total, queries = distinct.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD), max(1, -(-queries // QUERY_BLOCK))
    place = lambda n, seed: F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = distinct.select("key", "v", place(shards, 1).alias("shard"), each(blocks).alias("block"))
    asking = distinct.where("asks").select("key", "v", place(blocks, 2).alias("block"), each(shards).alias("shard"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(asking: pa.Table, stored: pa.Table) -> pa.Table:
        out = [], [], []
        if asking.num_rows and stored.num_rows:
            forest, questions = PrefixForest(matrix(stored), trees), matrix(asking)
            for q, found in enumerate(forest.candidates(questions, max(2 * (k + 1), int(effort * stored.num_rows)))):
                scores = forest.vectors[found] @ questions[q]
                if len(found) > k + 1:  # rows as near as the last one stay: their ids decide
                    near = scores >= np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
                    found, scores = found[near], scores[near]
                out[0].append(np.full(len(found), q))
                out[1].append(found)
                out[2].append(scores)
        q, found, scores = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in out)
        return pa.table([asking.column("key").take(pa.array(q)), stored.column("key").take(pa.array(found)), pa.array(scores, pa.float64())],
                        names=["asking", "key", "score"])

    found = asking.groupBy("block", "shard").cogroup(stored.groupBy("block", "shard")).applyInArrow(search, "asking string, key string, score double")
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "id")
    answers = (found.join(ids, "key").select("asking", "score", F.explode("ids").alias("id"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
               .groupBy("asking").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (asked.join(answers.withColumnRenamed("asking", "key"), "key").select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score")))
