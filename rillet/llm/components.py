"""Connected components of a table of links, by repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rillet.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked item with the smallest item it can reach.

    ``links`` holds two integer columns, read by position, in any direction; rows with a null and
    links of an item to itself count for nothing.  Returns (``item``, ``component``) for every item
    that has a link to another.  Each round points items at the smallest neighbour of their
    smallest neighbour (alternating large-star and small-star steps), so a chain of n items needs
    about log n rounds.  A hot item is never gathered: its neighbours are reduced by partial
    aggregates and its links are relabelled by a join.  Rounds are written to the shared folder,
    so an executor lost later costs no earlier round."""
    spark = links.sparkSession
    pairs = (links.toDF("a", "b").where("a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        path = scratch_path(spark, "links")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        # The same links by number and by sum of hashes: nothing has moved.
        now = tuple(pairs.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return pairs.groupBy(F.col("u").alias("item")).agg(F.min("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("item"), F.col("v").alias("component")).distinct())
        before = now
        pairs = _small_star(_large_star(pairs))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of an item to the item's smallest neighbour (or itself)."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link an item and all its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return (pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())
