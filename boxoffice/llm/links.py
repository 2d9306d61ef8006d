"""Connected components of a graph given by its links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.workspace import ensure_checkpoint_dir


def _pulled(links: DataFrame) -> DataFrame:
    """Link what stands at ``a`` to the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as ``doc_id`` and ``root``; roots themselves are left out.

    ``links`` has the columns ``a`` and ``b``. Each round first links every
    larger neighbour of an id to the smallest one, then the id itself with its
    smaller neighbours, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _pulled(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        pulled = _pulled(large)
        edges = pulled.select(F.col("b").alias("a"), F.col("root").alias("b")).union(pulled.select("a", F.col("root").alias("b"))).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("root"))
        state = now
