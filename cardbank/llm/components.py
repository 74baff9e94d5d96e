"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardbank.session import ensure_checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with ``low``, the smallest node among ``u`` and its neighbours.

    The minimum is a partial aggregate joined back, so a node with very many
    links spreads over tasks.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, root)`` per linked node; ``root`` is the smallest node it can reach.

    Alternates two rewirings until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one is.
    The number of steps grows with the logarithm of the longest chain. Each
    step is checkpointed to the shared folder. Links with a null end and links
    of a node to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))) \
        .distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest(both).where(F.col("v") > F.col("u")) \
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _nearest(larger)
        edges = near.select(F.col("v").alias("u"), F.col("low").alias("v")) \
            .unionByName(near.select("u", F.col("low").alias("v"))) \
            .where(F.col("u") != F.col("v")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")) \
        .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
