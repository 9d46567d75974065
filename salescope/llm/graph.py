"""Connected components of an undirected graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import Workspace


def connected_components(space: Workspace, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each round gives a node the smallest label among its neighbours' labels
    and its own, and then the label of that label, so distances halve. Sums
    over neighbours are partial before the shuffle; nothing is collected.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = space.save(both, "edges")
    labels = space.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("next"), "component")
        roots = lower.select(F.col("id").alias("next"), F.col("next").alias("root"))
        moved = space.save(lower.join(roots, "next").select("id", F.least("next", "root").alias("next"), "component"), "labels")
        changed = not moved.where("next <> component").isEmpty()
        labels = moved.select("id", F.col("next").alias("component"))
        if not changed:
            return labels
