"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.shared import settled


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them.

    With ``larger_only``, only neighbours larger than the node move (a large star);
    otherwise only smaller ones and the node itself do (a small star).
    """
    ways = links.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("near")),
                                          F.struct(F.col("dst").alias("node"), F.col("src").alias("near"))))
                        .alias("way")).select("way.*")
    if not larger_only:
        ways = ways.where("near < node")
    least = ways.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    moved = ways.join(least, "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("near").alias("src"), F.col("least").alias("dst"))
    else:
        own = least.select(F.col("node").alias("src"), F.col("least").alias("dst"))
        moved = moved.where("near != least").select(F.col("near").alias("src"), F.col("least").alias("dst")).union(own)
    return moved.where("src != dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: columns node and component (its smallest node).

    ``links`` has two columns src and dst of one type.  Large-star and small-star steps
    alternate until every node links to its component's smallest node; the number of
    rounds grows with the logarithm of the longest chain, and no step gathers a
    component in one row.  Unlinked nodes and links with a null end are left out.
    """
    now = settled(links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while True:
        after = settled(_star(_star(now, larger_only=True), larger_only=False))
        # Both sides are sets of links; equal sums of hashes and equal counts mean equal sets.
        state = [F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))]
        if now.agg(*state).first() == after.agg(*state).first():
            break
        now = after
    return after.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        after.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    )
