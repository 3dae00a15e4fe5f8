"""Mix documents of several sources to tempered weights.

A source that holds most of the text would dominate training.  Raising every
source's share of bytes to a power below one and normalising flattens the mix.
The power is found by bisection so that the mix meets a target: an entropy, or a
limit on how often the most repeated source is read.  Every source is read at
least once, so no text is lost; smaller sources are read again in part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Blocks per source in which the partial pass is counted.
BLOCKS = 4096
# A plan of at most this many sources, some 50 bytes each, is sent to every executor.
BROADCAST_SOURCES = 100_000


def tempered(shares: list[float], power: float) -> list[float]:
    """Shares raised to ``power`` and normalised."""
    top = max(shares)
    raised = [(s / top) ** power for s in shares]
    return [x / sum(raised) for x in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def passes(shares: list[float], weights: list[float]) -> list[float]:
    """How often each source is read in the smallest mix that reads every source at least once."""
    budget = max((s / w for s, w in zip(shares, weights)), default=0.0)
    return [budget * w / s for s, w in zip(shares, weights)]


def find_power(shares: list[float], max_passes: float | None = None, target_entropy: float | None = None) -> float:
    """The smallest power in [0, 1], hence the flattest mix, within the limits given.

    ``max_passes`` bounds how often a source is read.  ``target_entropy`` (in
    nats) is the flatness wanted; the mix stays no flatter than that.
    """
    def within(power: float) -> bool:
        weights = tempered(shares, power)
        return ((max_passes is None or max(passes(shares, weights)) <= max_passes)
                and (target_entropy is None or entropy(weights) <= target_entropy))

    if within(0.0):
        return 0.0
    low, high = 0.0, 1.0  # shares as they are need no repetition
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mix_sources(docs: DataFrame, max_passes: float = 1.5, target_entropy: float | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """The readings of every document in the mix.

    Sources are weighed by the bytes of their texts in UTF-8, which follow tokens
    also in scripts without spaces.

    Returns the input's columns plus reading (1 for the first), mix_position
    (double in [0, 1); sorted by it, every stretch of the mix holds the sources
    in their weights), mix_words (the document's number of words) and
    mix_weight (its source's share of the mix's bytes).  These replace input columns of
    the same names.

    Every document is read at least once.  Null sources are one source of their
    own.  Repeated rows share their decision.  Sources without text are read
    once, with weight 0.  An empty table gives an empty mix.

    A source's last, partial pass takes its documents in the order of a seeded
    hash until the byte budget is met.  Bytes are summed per block of hash
    values first, then only inside the block where the budget ends, so no task
    holds a source.  The Spark driver sees one row per source, never documents.
    Texts are not shuffled.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    unit = lambda hashed: hashed / F.lit(2.0 ** 64) + F.lit(0.5)
    sized = docs.select(F.col(source_col).alias("source"), order.alias("place"), size.alias("n")).withColumn(
        "block", F.floor(unit(F.col("place")) * BLOCKS).cast("int")).checkpoint()
    blocks = sized.groupBy("source", "block").agg(F.sum("n").alias("n")).checkpoint()
    totals = [(r.source, r.n) for r in blocks.groupBy("source").agg(F.sum("n").alias("n")).collect()]
    counted = [(source, n) for source, n in totals if n]
    whole = sum(n for _, n in counted)
    shares = [n / whole for _, n in counted]
    weights = tempered(shares, find_power(shares, max_passes, target_entropy)) if shares else []
    plan = {source: (1, 0, 1.0, 0.0) for source, _ in totals}
    for (source, n), reads, weight in zip(counted, passes(shares, weights), weights):
        full = int(reads + 1e-9)
        plan[source] = (full, max(0, round((reads - full) * n)), max(reads, 1.0), weight)
    key = docs.schema[source_col].dataType.simpleString()
    budgets = spark.createDataFrame([(source, row[1]) for source, row in plan.items() if row[1]], f"key {key}, budget long")

    # The partial pass ends inside one block of each source: find it, then the last document taken.
    run = Window.partitionBy("source").orderBy("block")
    ends = (blocks.withColumn("upto", F.sum("n").over(run)).join(budgets, F.col("source").eqNullSafe(F.col("key")))
            .where("upto >= budget and upto - n < budget")
            .select("key", F.col("block").alias("last_block"), (F.col("budget") - F.col("upto") + F.col("n")).alias("needed")))
    inside = sized.join(ends, F.col("source").eqNullSafe(F.col("key")) & (F.col("block") == F.col("last_block")))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("place")) - F.col("n")
    last = {r.source: r.last for r in inside.withColumn("before", before).where("before < needed")
            .groupBy("source").agg(F.max("place").alias("last")).collect()}

    own_plan = "_".join(["mix_plan", *docs.columns])  # no column of the input has this name
    table = spark.createDataFrame([(source, full, last.get(source), reads, weight) for source, (full, _, reads, weight) in plan.items()],
                                  f"key {key}, full int, last long, reads double, weight double").select(F.struct("*").alias(own_plan))
    if len(plan) <= BROADCAST_SOURCES:  # else Spark joins by shuffling
        table = F.broadcast(table)
    got = lambda name: F.col(f"{own_plan}.{name}")
    readings = F.sequence(F.lit(1), got("full") + F.when(order <= got("last"), 1).otherwise(0))
    full_pass = F.xxhash64(F.col(id_col), F.lit(seed), F.col("reading"))
    place = unit(F.when(F.col("reading") > got("full"), order).otherwise(full_pass))
    own = [c for c in docs.columns if c not in ("reading", "mix_position", "mix_words", "mix_weight")]
    return (docs.select(*own).join(table, F.col(source_col).eqNullSafe(got("key")))
            .select(*own, own_plan, F.explode(readings).alias("reading"))
            .select(*own, "reading", ((F.col("reading") - 1 + place) / got("reads")).alias("mix_position"),
                    words.alias("mix_words"), got("weight").alias("mix_weight")))
