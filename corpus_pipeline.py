"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where docs is what the stage before it
kept, and returns a DataFrame. ``run`` stores every stage's result as Parquet in
the shared checkpoint folder and reads it back for the next one. All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, line_dedup, near_dedup, packing, quality
from tillroll.llm.tables import read_table
from tillroll.plans.stages import materialize

# Percentage of their word sequences that near-duplicates in training data share at least.
NEAR_DUPLICATE_PERCENT = 80


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and unnatural documents."""
    references = quality.language_references(docs)
    verdict = quality.judge_quality(spark, references, F.col("text"))
    judged = docs.select(F.struct(*docs.columns).alias("document"), verdict.alias("verdict"))
    return judged.where("verdict.kept").select("document.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; what then falls short of the length rule goes.

    Such a rest says little by itself, and being short it would pass for a new document.
    """
    cut = line_dedup.remove_repeated_lines(docs)
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    left = cut.where((F.col("n_removed") == 0) | (words >= quality.QualityLimits().min_words))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_per_group(docs, NEAR_DUPLICATE_PERCENT)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents, packed into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs.select("doc_id", "text"), path)


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
