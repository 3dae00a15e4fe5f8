"""Connected components of an edge list by iterative minimum-label propagation.

Every vertex starts with its own id as label; in each round a vertex takes the
smallest label among itself and its neighbours.  Each round is one join and
one aggregation by vertex, so the work spreads over the cluster; the loop stops
when a round changes nothing.  The label of a component is its smallest
vertex id.

Each round's labels are checkpointed to the configured checkpoint folder, so
a round reads the previous round's result instead of recomputing the whole
chain and the plans do not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Writes a small intermediate table to the shared checkpoint folder and cuts its lineage.

    What is read later is what was written, also after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; ``edges`` holds undirected ``(src, dst)`` pairs."""
    links = materialize(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = materialize(vertices.select("id", F.col("id").alias("component")))
    changed = 1
    while changed:
        offers = (
            links.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id")).agg(F.min("component").alias("_offer"))
        )
        best = F.least("component", F.coalesce("_offer", "component"))
        updated = labels.join(offers, "id", "left").select(
            "id", best.alias("component"), (best < F.col("component")).alias("_changed"))
        updated = materialize(updated)
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("id", "component")
    return labels
