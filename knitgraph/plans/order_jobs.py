"""Jobs over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.operators.four_cycles import item_four_cycles
from knitgraph.plans.tables import table


def order_part_four_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part, how often two orders share it and a second part."""
    held = table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").cast("long").alias("holder"), F.col("l_partkey").cast("long").alias("item"))
    return item_four_cycles(held).withColumnRenamed("item", "part")
