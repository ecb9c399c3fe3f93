"""Four-cycles of a two-sided graph: two holders that have the same two items.

All vertices of both sides are ranked by degree.  A four-cycle is found once, from its
highest-ranked corner, as two paths of two edges that end in the opposite corner.  Such a path
never runs through a vertex of higher rank than its start, so an item that everyone holds, or a
holder of everything, is not a centre of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_four_cycles(held: DataFrame) -> DataFrame:
    """``(item, cycles)``: four-cycles through every item that is in one.

    ``held`` names ``(holder, item)`` pairs; repeated rows count once and rows with a NULL not at
    all.  Equal values in the two columns have nothing to do with each other.
    """
    pairs = held.select("holder", "item").where("holder IS NOT NULL AND item IS NOT NULL").distinct()
    items = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("item_degree"))
    holders = pairs.groupBy("holder").agg(F.count(F.lit(1)).alias("holder_degree"))
    ranked = pairs.join(items, "item").join(holders, "holder").select(
        F.struct("holder_degree", "holder").alias("holder"), F.struct("item_degree", "item").alias("item"))
    # Of equal degrees, items rank above holders.
    item_above = F.col("item.item_degree") >= F.col("holder.holder_degree")

    def paths(centre: str, start: str, start_above) -> DataFrame:
        """Paths start - centre - end from the higher-ranked ends."""
        starts = ranked.where(start_above).select(centre, F.col(start).alias("start"))
        ends = ranked.select(centre, F.col(start).alias("end"))
        return starts.join(ends, centre).where(F.col("end") < F.col("start"))

    n = F.col("n")
    between_items = (paths("holder", "item", item_above)
                     .groupBy(F.col("start.item").alias("a"), F.col("end.item").alias("b"))
                     .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    as_ends = between_items.select(F.explode(F.array("a", "b")).alias("item"), F.expr("n * (n - 1) div 2").alias("cycles"))
    same_holders = Window.partitionBy("a", "b")
    as_centres = (paths("item", "holder", ~item_above)
                  .select(F.col("item.item").alias("item"), F.col("start.holder").alias("a"), F.col("end.holder").alias("b"))
                  .withColumn("n", F.count(F.lit(1)).over(same_holders)).where("n > 1")
                  .select("item", (n - 1).alias("cycles")))
    return as_ends.unionByName(as_centres).groupBy("item").agg(F.sum("cycles").alias("cycles"))
