"""Jobs on the documents of a data folder; each returns one row per document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    contamination, infilling, language, likelihood, line_dedup, near_dedup, packing, quality,
    quality_classifier, token_counts,
)
from tillroll.llm.tables import id_fold, read_documents, read_table


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on three of four id folds."""
    documents = read_documents(spark, data_dir)
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(documents.where(~held_out))
    found = language.predict_language(spark, model, F.col("text"))
    return (documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what the quality rules look at and decide which documents stay."""
    documents = read_documents(spark, data_dir)
    references = quality.language_references(documents)
    found = quality.judge_quality(spark, references, F.col("text"))
    return documents.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
        "found.n_repeat_words", "found.base_failed", "found.kept", "found.char_distance",
        "found.word_distance")


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``tokenizer_dir`` holds the vocabulary files; the default is TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n_tokens = token_counts.count_tokens(spark, model, F.col("text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return (read_documents(spark, data_dir)
            .select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a ten-word window of a benchmark item."""
    found = contamination.report_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
                        .alias("items_sha256"), "contaminated")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the three-line passages that earlier documents hold."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents; the one with the smallest id of each group is kept."""
    groups = near_dedup.group_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def score_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models learnt from four of five id folds."""
    held_out = id_fold(F.col("doc_id"), 5) == 1
    documents = read_documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    scored = likelihood.score_documents(documents, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "likelihood.*")


def pack_sequences(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens; one row per piece.

    ``tokenizer_dir`` holds the vocabulary files; the default is TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_documents(spark, data_dir), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on two of three id folds of the labels."""
    held_out = id_fold(F.col("doc_id"), 3) == 1
    documents = read_documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit_quality(documents, labels.where(id_fold(F.col("doc_id"), 3) != 1))
    score = quality_classifier.score_quality(spark, model, F.col("text"))
    return (documents.select("doc_id", "held_out", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange half of the documents for infilling, and restore each text from the result."""
    made = infilling.fill_in_middle(F.col("text"), F.col("doc_id"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    restored = infilling.restore_text(F.col("made.output"), F.col("made.form"))
    return (read_documents(spark, data_dir).select("doc_id", made.alias("made"))
            .select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
                    digest(F.col("made.output")).alias("output_sha256"),
                    digest(restored).alias("restored_sha256")))
