"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    lower,
    sha2,
    size,
)

from offblock.llm.bit_sliced_search import BitSlicedIndex
from offblock.llm.decontamination import find_contamination
from offblock.llm.jaccard_join import SimilarityConfig, jaccard_join
from offblock.llm.language_id import fit_language_classifier, identify_languages
from offblock.llm.language_model import train_and_score
from offblock.llm.mixing import cyclic_weights, plan_mix
from offblock.llm.quality import Site, fit_quality_classifier, score_quality
from offblock.llm.sharding import repartition_by_shard
from offblock.llm.tables import read_table
from offblock.llm.toxicity import fit_toxicity_model, score_toxicity
from offblock.llm.url_filter import filter_urls
from offblock.llm.vector_codes import encode_vectors, train_codebooks, with_group_error
from offblock.sources.tables import create_local_dataframe

WEIGHT_CYCLE = (1, 2, 3)
SHARDS = range(64)

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def defect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality classifier's training labels for two defects: junk and toxic language."""
    labels = read_table(spark, data_dir, "labels")
    return labels.select("doc_id", (1 - col("quality")).alias("junk"), "toxic")


def document_site() -> Site:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return Site(col("source"), col("lang"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents, WEIGHT_CYCLE)).drop("key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the rule matching it or one of its aliases."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count.

    Documents are linked when their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    documents = read_table(spark, data_dir, "documents")
    return jaccard_join(documents, SimilarityConfig(width=3, threshold=0.9)).drop(
        "key", "component_key"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.of(vectors).top_k(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, and a ``keep`` flag."""
    documents = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(documents, defect_labels(spark, data_dir))
    return score_quality(documents, classifier, document_site()).drop("key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    predictions = identify_languages(
        documents, fit_language_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out a seventh of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=7)
    model, scores = train_and_score(
        documents.filter(~held_out), documents.filter(held_out)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition by shard."""
    return repartition_by_shard(read_table(spark, data_dir, "documents"), SHARDS)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each vector in 16 bytes and report the quantization error per vector and per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    return with_group_error(
        encode_vectors(vectors, codebooks, keep=["label"]), "label"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and locate toxicity in each document, holding out a fifth of them from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
