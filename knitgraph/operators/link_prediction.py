"""Which absent pairs will be joined next, learned from how the graph has grown.

Candidates are absent pairs with a common neighbour that ranks below both in degree order.
That order bounds their number whatever the hubs' degrees; pairs that share nothing but a
hub are no candidates, as a hub says little about who meets whom.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knitgraph.operators.degrees import degrees
from knitgraph.operators.wedges import wedges_by_degree


def candidate_pairs(edges: DataFrame) -> DataFrame:
    """``(u, v, shared, closeness, u_degree, v_degree)`` of every candidate.

    ``shared`` counts the common neighbours below both ends; ``closeness`` weighs each of them
    by how few others it knows (Adamic and Adar, 2003).
    """
    degree_table = degrees(edges)

    def degree_of(name: str) -> DataFrame:
        return degree_table.select(F.col("vertex").alias(name), F.col("degree").alias(f"{name}_degree"))

    wedges = wedges_by_degree(edges, degree_table).join(degree_of("center"), "center")
    pairs = wedges.groupBy("u", "v").agg(
        F.count(F.lit(1)).alias("shared"), F.sum(1 / F.log(F.col("center_degree").cast("double"))).alias("closeness"))
    absent = pairs.join(edges.select("u", "v"), ["u", "v"], "left_anti")
    return absent.join(degree_of("u"), "u").join(degree_of("v"), "v").select(
        "u", "v", "shared", "closeness", "u_degree", "v_degree")


def _with_features(pairs: DataFrame) -> DataFrame:
    low = F.least("u_degree", "v_degree").cast("double")
    high = F.greatest("u_degree", "v_degree").cast("double")
    return pairs.withColumn("features", array_to_vector(F.array(
        F.log(F.col("shared").cast("double")), F.log("closeness"), F.log(low), F.log(high), F.col("shared") / low)))


def learn_links(earlier: DataFrame, later: DataFrame) -> LogisticRegressionModel | None:
    """Fit the chance that a candidate of the ``earlier`` edges is among the ``later`` ones.

    None if none of the candidates was joined, or all of them.
    """
    joined = later.select("u", "v", F.lit(1.0).alias("joined"))
    rows = _with_features(candidate_pairs(earlier)).join(joined, ["u", "v"], "left").select(
        "features", F.coalesce("joined", F.lit(0.0)).alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)


def predict_links(edges: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``(u, v, shared, probability)`` of every candidate; without a model the chance is NULL."""
    pairs = candidate_pairs(edges)
    if model is None:
        return pairs.select("u", "v", "shared", F.lit(None).cast("double").alias("probability"))
    return model.transform(_with_features(pairs)).select(
        "u", "v", "shared", vector_to_array("probability")[1].alias("probability"))
