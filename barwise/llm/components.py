"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared_files import stored


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Connect each node's neighbours to the least node among them and itself.

    ``upward`` moves only neighbours above the node, otherwise those below it.  Links are
    pairs (a, b) with a < b, on input and output.
    """
    turned = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    near = turned.unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("other"))) if upward else turned
    least = near.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = near.join(least, "node")
    if upward:
        moved = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).unionByName(
            least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the least node that it can reach: columns node and root.

    ``links`` has long columns a and b with a < b.  The number of rounds grows with the
    logarithm of the longest chain; every round is stored, so a lost executor costs little.
    """
    def summary(df: DataFrame):
        return df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    links = stored(links.distinct(), "links")
    state = summary(links)
    while state[0]:
        links = stored(_stars(_stars(links, upward=True), upward=False), "links")
        before, state = state, summary(links)
        if before == state:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
