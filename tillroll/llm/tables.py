"""Readers of the text tables, and column expressions that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns doc_id, text, lang and source of every document."""
    return spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", "lang", "source")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the checksum of its id as text; null ids fall into fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
