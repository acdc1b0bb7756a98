"""Connected components of a link table, by alternating large and small stars.

Each pass hangs every node under the smallest neighbour it sees; after a
number of passes that grows with the logarithm of the longest path, every node
points straight at the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import join_uneven, stored


def _star(links: DataFrame, total: int) -> DataFrame:
    """Hang the neighbours ``b`` of each ``a`` under the smallest of them, ``a`` included."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("degree"))
    return join_uneven(links, lowest.withColumn("low", F.least("a", "low")), "a", "degree", total)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each node of ``links(a, b)`` that is not its component's smallest.

    Links to itself or with a NULL end are ignored, repeated links count once,
    and an empty table gives an empty result. The links of a busy node stay
    spread over all tasks.
    """
    current = stored(links.filter(F.col("a") != F.col("b"))
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, total = now, 2 * now[0]
        mirrored = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(mirrored, total).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _star(large, total)
        hung = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        current = stored(hung.select("e.*").filter("a <> b").distinct(), "links")
