"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema. See the individual operators for how nulls, blank
texts and duplicate rows are handled; empty input produces empty output. Every stage evaluates the
full text, regardless of length, and either keeps or drops a document without truncating it.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock.llm.decontamination import drop_contaminated
from offblock.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from offblock.llm.mixing import cyclic_weights, mix_sources
from offblock.llm.quality import drop_low_quality, fit_quality_classifier
from offblock.llm.queries import SHARDS, WEIGHT_CYCLE, defect_labels, document_site
from offblock.llm.sharding import repartition_by_shard
from offblock.llm.tables import read_table, store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic, blank and null texts using a classifier fitted on the labelled ``docs``."""
    classifier = fit_quality_classifier(docs, defect_labels(spark, sf_dir))
    return drop_low_quality(docs, classifier, document_site())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample sources to their target weights. Repeated rows keep their id."""
    return mix_sources(docs, cyclic_weights(docs, WEIGHT_CYCLE))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` column and repartition by it."""
    return repartition_by_shard(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
