"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (its smallest node) for every node of the links a, b.

    Each pass points every node to the neighbour that comes first in a random order,
    and keeps only links between different targets. The links left shrink by a share
    in each pass, also in long chains. No links give no rows.
    """
    def both_ways(x: DataFrame) -> DataFrame:
        return x.select("a", "b").union(x.select(F.col("b").alias("a"), F.col("a").alias("b")))

    links = links.select("a", "b").where("a != b")
    labels = staged(both_ways(links).select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")), "components")
    while not links.isEmpty():
        order = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("n"))
        first = (both_ways(links).groupBy("a").agg(F.min(order).alias("first"))
                 .select(F.col("a").alias("from"), F.least(F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("n")),
                                                           F.col("first"))["n"].alias("to")))
        first = staged(first, "components")
        labels = staged(labels.join(first, F.col("root") == F.col("from"), "left")
                        .select("node", F.coalesce("to", "root").alias("root")), "components")
        links = staged(links.join(first.select(F.col("from").alias("a"), F.col("to").alias("a to")), "a")
                       .join(first.select(F.col("from").alias("b"), F.col("to").alias("b to")), "b")
                       .select(F.col("a to").alias("a"), F.col("b to").alias("b")).where("a != b").distinct(), "components")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
