"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked id to the smallest id it can reach: (``id``, ``component``).

    ``links`` has two columns of ids.  Every id points to smaller ones; in
    each round it keeps the smallest, hands its other links down to that one
    and then points past it.  The rounds needed grow with the logarithm of
    the longest chain.  The smallest id of a component has no row unless it
    came linked with itself.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("up")).filter("id <> up").distinct().checkpoint()
    )
    while True:
        best = edges.groupBy("id").agg(F.min("up").alias("up")).checkpoint()
        others = (
            edges.join(best.withColumnRenamed("up", "best"), "id")
            .filter("up > best")
            .select(F.col("up").alias("id"), F.col("best").alias("up"), F.lit(True).alias("moved"))
        )
        further = best.select(F.col("id").alias("up"), F.col("up").alias("next"))
        jumped = best.join(further, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), F.col("next").isNotNull().alias("moved")
        )
        edges = jumped.unionByName(others).groupBy("id", "up").agg(F.max("moved").alias("moved")).checkpoint()
        if edges.filter("moved").isEmpty():
            return edges.select("id", F.col("up").alias("component"))
        edges = edges.drop("moved")
