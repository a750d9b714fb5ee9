"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``id, root`` for every node with an edge: root is the smallest id of its component.

    ``edges`` has long columns a and b.  Each round links every node's larger neighbours, then
    its smaller ones, to the smallest of them, until every component is a star around its root.
    The number of edges never grows, and the number of rounds grows with the logarithm of the
    component sizes.  Nulls and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def state(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, state(stars)
    while before != now:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = (large.join(_smallest(large), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").filter("a <> b").distinct())
        stars = small.checkpoint()
        before, now = now, state(stars)
    roots = stars.select(F.col("b").alias("id")).distinct().withColumn("root", F.col("id"))
    return stars.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)
