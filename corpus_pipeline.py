"""From raw documents to training shards: good, unlike and uncontaminated texts, mixed by source.

Each stage takes the rows that the one before it left, and is written before the next begins, so a lost executor
never sends the work back beyond its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm.decontamination import contamination
from faunaflow.llm.mixing import mix_sources, tempered_weights
from faunaflow.llm.near_duplicates import near_duplicates
from faunaflow.llm.quality_classifier import quality_scores
from faunaflow.llm.selection import without
from faunaflow.llm.sharding import shard
from faunaflow.llm.storage import Workspace
from faunaflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return without(docs, quality_scores(docs, labels).filter("score < 0.5"))


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return without(docs, near_duplicates(docs, shingle_words=5, percent=80).filter("NOT kept"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out at random, so that small sources weigh more, in random order and with their ``copy``."""
    return mix_sources(docs, tempered_weights(docs, 0.7), epochs=1.0)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows with their shard of 16 and their place in it, the copies of a document scattered."""
    return shard(docs, shards=16, scatter_by=("text", "copy")).drop("copy")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", unlike_documents),
    ("decontamination", uncontaminated_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; the result is read from its written table."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
