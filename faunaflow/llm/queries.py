"""One function of (spark, tables_dir) for each corpus job over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.llm.decontamination import contamination
from faunaflow.llm.line_frequency import judge_documents
from faunaflow.llm.mixing import mix_sources, tempered_weights
from faunaflow.llm.near_duplicates import near_duplicates
from faunaflow.llm.quality_classifier import quality_scores
from faunaflow.llm.repeated_lines import repeated_lines_removed
from faunaflow.llm.sharding import shard
from faunaflow.llm.token_counts import token_counts
from faunaflow.llm.token_files import token_file_digest, write_token_files
from faunaflow.llm.toxicity import THRESHOLD, toxicity_scores
from faunaflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; one document of each group is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def coded_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token ids and read each document's place, size and checksum back."""
    path = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_file_digest(spark, path)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources lifted: each weighs its bytes to the power of 0.7, over one epoch."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, tempered_weights(docs, 0.7), epochs=1.0)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in 16 shards of equal bytes, with size and checksum of the text that was placed there."""
    placed = shard(read_table(spark, tables_dir, "documents"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in passages of 13 words of the benchmark, and a checksum of the items found."""
    judged = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=13, percent=5)
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that quality rules look at, and whether a document keeps enough text without its source's common lines."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier document holds them, and a checksum of what is left."""
    left = repeated_lines_removed(read_table(spark, tables_dir, "documents"), least_chars=10)
    text = F.coalesce("kept_text", F.lit(""))
    return left.select("document.doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out of training."""
    return _predicted(toxicity_scores(read_table(spark, tables_dir, "documents"), _training_labels(spark, tables_dir, "toxic")), THRESHOLD)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; a third of the labels is held out of training."""
    return _predicted(quality_scores(read_table(spark, tables_dir, "documents"), _training_labels(spark, tables_dir, "quality")), 0.5)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _training_labels(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").filter(~_held_out()).select("doc_id", F.col(name).alias("label"))


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
