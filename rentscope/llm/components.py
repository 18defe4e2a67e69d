"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each round first ties a node's larger neighbours to the smallest one, then its smaller ones.  The links
    shrink to stars in a number of rounds that grows with the logarithm of the longest path.  Every round is
    written, so neither plan nor lost executors make it start over.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        tied = both.join(least, both["a"] == least["node"]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct()
        tied = stored(tied, "components")
        least = tied.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        links = stored(tied.join(least, tied["a"] == least["node"])
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                       .select("x.*").where("a <> b").distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
