"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.session import shared_dir


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and the node itself.

    ``smaller_only`` moves the neighbours below a node (and the node), otherwise those above it.
    """
    sides = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("_c"))
    near = sides.join(centre, "a")
    if smaller_only:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("_c").alias("b"))
    else:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_c").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; the root is the smallest node reachable.

    Each round halves what is left of long chains, so the rounds grow with the
    logarithm of the longest one. Every round is stored in the shared folder;
    only a count and a checksum of the links come back to the driver.
    """
    shared_dir(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark[0] == 0 or mark == seen:
            break
        seen = mark
        links = _stars(_stars(links, smaller_only=False), smaller_only=True).checkpoint()
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
