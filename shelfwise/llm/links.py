"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns a, b) to one ``root`` node of its component.

    Every pass hooks each node to its smallest neighbour and contracts the
    graph to the nodes that others hook to, so the edge list shrinks until
    none is left.  With node ids that are hashes the number of passes grows
    with the logarithm of the longest path.  Passes are cut with
    ``checkpoint``, so a lost executor costs one pass at most.  Only edge
    counts reach the Spark driver.

    Returns columns node, root; no rows for an empty edge list.  Edges from a
    node to itself or with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    rest = (edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct().checkpoint())
    labels = None
    while not rest.isEmpty():
        both = rest.select("a", "b").union(rest.select("b", "a")).toDF("node", "other")
        hooks = both.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("root"))
        # One jump from parent to grandparent halves the paths that hooking leaves.
        up = hooks.toDF("root", "top")
        hooks = hooks.join(up, "root").select("node", F.col("top").alias("root")).checkpoint()
        if labels is None:
            labels = hooks
        else:
            labels = labels.join(hooks.toDF("root", "top"), "root", "left").select(
                "node", F.coalesce("top", "root").alias("root")).checkpoint()
        a, b = hooks.toDF("a", "ra"), hooks.toDF("b", "rb")
        rest = (rest.join(a, "a").join(b, "b").where("ra <> rb")
                .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct().checkpoint())
    if labels is None:
        return rest.toDF("node", "root")
    return labels
