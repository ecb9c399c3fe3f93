"""From raw web documents to training tokens.

``STAGES`` lists the steps in order.  Each takes a session, the documents that the step
before kept and the folder of Parquet tables, and returns what goes on; every step but the
last returns documents with the columns they came with.  ``run`` writes each result to the
shared work folder before the next step reads it, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.llm.common import ROW_KEY, saved, with_row_keys
from knitgraph.llm.decontamination import contamination
from knitgraph.llm.quality import learn_quality, quality_score
from knitgraph.llm.secret_scan import without_secrets
from knitgraph.llm.segmentation import piece_model_file, sample_segmentations
from knitgraph.llm.simhash import near_duplicates
from knitgraph.plans.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = learn_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: one with the smallest id, if any has an id."""
    rows = with_row_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no id"), F.col("doc_id"), F.col(ROW_KEY))
    groups = near_duplicates(rows.select(place.alias("place"), "text"), id_col="place", shingle_words=3, max_bits=2)
    key = F.col("place")[ROW_KEY]
    copies = groups.where(key != F.col("component_id")[ROW_KEY]).select(key.alias(ROW_KEY))
    return rows.join(copies, ROW_KEY, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of ten words of a benchmark item."""
    rows = with_row_keys(docs)
    found = contamination(rows, table(spark, data_dir, "benchmark"), window_words=10, id_col=ROW_KEY)
    return rows.join(found.where("n_hit > 0").select(ROW_KEY), ROW_KEY, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay."""
    clean = docs.withColumn("text without secrets", without_secrets(F.col("text")))
    masked = {"text": F.col("text without secrets")}
    if "n_chars" in docs.columns:
        same = F.col("text").eqNullSafe(F.col("text without secrets"))
        masked["n_chars"] = F.when(same, F.col("n_chars")).otherwise(F.length("text without secrets").cast("long"))
    return clean.withColumns(masked).select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut every document into vocabulary pieces, in two sampled ways."""
    return sample_segmentations(docs, piece_model_file(), k=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents table and return the training pieces."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = saved(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
