"""Corpus jobs over a folder of Parquet tables: each reads its table, applies one
operator with production parameters and returns the whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knitgraph.llm.common import ROW_KEY, crc_fold, with_row_keys
from knitgraph.llm.decontamination import contamination
from knitgraph.llm.language import identify_language, learn_dictionaries
from knitgraph.llm.quality import learn_quality, quality_score
from knitgraph.llm.secret_scan import KINDS, secret_spans, written_spans
from knitgraph.llm.segmentation import piece_model_file, sample_segmentations
from knitgraph.llm.simhash import near_duplicates
from knitgraph.llm.token_budgets import count_tokens
from knitgraph.llm.token_files import read_token_files, token_index, tokenizer_file, write_token_files
from knitgraph.llm.toxicity import learn_toxicity, tag_toxicity
from knitgraph.llm.url_templates import UrlRule, judge_urls
from knitgraph.llm.vector_search import top_k, usable, whole_numbers
from knitgraph.llm.whitening import identity_error, whiten
from knitgraph.plans.tables import table
from knitgraph.session import fresh_dir


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.best").alias("lang_pred"), "r.score", "r.margin",
                        F.col("r.language").isNotNull().alias("accepted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = table(spark, data_dir, "documents")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    model = learn_quality(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all other vectors."""
    vectors = table(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into ORC token files and index what the files hold."""
    path = fresh_dir(spark, "tokens")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_index(read_token_files(spark, path))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic spans of every document, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    tagger = learn_toxicity(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), tag_toxicity(F.col("text"), tagger).alias("r"))
    return found.select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"),
                        "r.spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie inside benchmark passages, and whose.

    Every row is judged on its own, also where ids are missing or repeated.
    """
    docs = with_row_keys(table(spark, data_dir, "documents").select("doc_id", "text"))
    rows = docs.select(F.struct("doc_id", ROW_KEY).alias("row"), "text")
    found = contamination(rows, table(spark, data_dir, "benchmark"), window_words=10, id_col="row")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


URL_RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"),
             UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with a digest of those in known formats."""
    found = secret_spans(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written_spans(F.col("known")), 256).alias("base_sha256"),
                        written_spans(F.array_sort(F.concat("known", "random"))).alias("spans"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, seeded by its id, and whether each
    decodes to the text it came from."""
    return sample_segmentations(table(spark, data_dir, "documents"), piece_model_file(), k=2)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every vector, and how far it lies from the mean.

    Entries are whole numbers, so sums and deviations are exact.
    """
    vectors = table(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform(whole_numbers(F.col("embedding")), lambda x: x + 100_000).alias("vector"))
    found = whiten(vectors, components=8)
    n = F.lit(found.n).cast("long")
    gaps = F.zip_with("vector", F.array(*map(F.lit, found.sums)).cast("array<long>"), lambda x, s: n * x - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g * g)
    explained = F.array(*[F.lit(float(v / found.total_variance) if found.total_variance else 0.0) for v in found.variances])
    return (found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained.cast("array<double>"), F.col("place")).alias("explained"),
                    F.lit(identity_error(found.rows, len(found.variances))).alias("identity_error")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 512 tokens."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
