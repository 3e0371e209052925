"""Structured Streaming over the late line feed.

The feed is read as a file stream in delivery order. A state store keyed by
``line_ref`` knows every line seen so far, so a batch costs what it brings and
never reads what earlier batches stored. Each line is handed on in the batch that
first brings it, from its delivery with the smallest delivery id. Progress and
state live in the query's checkpoint folder, and every output of batch ``n`` goes
to a location named after ``n`` that a replay replaces; so a restart neither
loses nor repeats a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.transactions import classify_transactions
from tillroll.sources.stages import read_stage_if_any
from tillroll.sources.tables import FEED_SCHEMA

FEED_LINE_COLUMNS = ("line_ref", "invoice", "stock_code", "description", "quantity", "invoice_ts",
                     "price", "customer_id", "country", "first_arrived_at", "transaction_type",
                     "line_value")
# Bytes of feed files that one micro-batch takes when it isn't told how many files to take.
BATCH_BYTES = 512 * 1024 * 1024
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The feed files under ``source`` (a folder or a glob) as a stream.

    With None for ``files_per_trigger``, a batch takes files up to BATCH_BYTES. A batch has
    a fixed cost, so many small files are then read in a few batches.
    """
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None
             else ("maxFilesPerTrigger", files_per_trigger))
    return spark.readStream.schema(FEED_SCHEMA).option(*limit).parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _first_delivery():
    """Of the deliveries of one line, all columns of the one with the smallest delivery id."""
    cols = [c for c in FEED_SCHEMA.fieldNames() if c != "line_ref"]
    return F.min_by(F.struct(*cols), "delivery_id").alias("_first")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per line_ref of a batch table: its delivery with the smallest delivery id."""
    return deliveries.groupBy("line_ref").agg(_first_delivery()).select("line_ref", "_first.*")


def new_lines(stream: DataFrame) -> DataFrame:
    """Per micro-batch, the first delivery of each line that no earlier batch brought.

    All rows of a batch carry its start time, also when it is replayed. A line is new
    as long as its first and last batch are the same.
    """
    seen = (stream.withColumn("_batch", F.current_timestamp()).groupBy("line_ref")
            .agg(_first_delivery(), F.min("_batch").alias("_since"), F.max("_batch").alias("_last")))
    return seen.where(F.col("_since") == F.col("_last")).select("line_ref", "_first.*")


def typed_feed_lines(first: DataFrame) -> DataFrame:
    """Feed lines with their type and value, in the stored layout."""
    return (classify_transactions(first.withColumn("source", F.lit("feed")))
            .withColumnRenamed("arrived_at", "first_arrived_at")
            .select("delivery_id", *FEED_LINE_COLUMNS))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, not on the executors' heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_deduplicated(spark: SparkSession, source: str, checkpoint: str,
                     on_lines: Callable[[DataFrame, int], None],
                     files_per_trigger: int | None = 1) -> None:
    """Hand ``on_lines`` the new labelled lines of each batch available now, and stop.

    Computing the lines updates the state, so ``on_lines`` runs them once: it writes them,
    or stores them first to use them again.
    """
    lines = new_lines(feed_stream(spark, source, files_per_trigger))
    with state_on_disk(spark):
        query = (lines.writeStream.outputMode("update")
                 .foreachBatch(lambda batch, batch_id: on_lines(typed_feed_lines(batch), batch_id))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def append_feed_lines(spark: SparkSession, source: str, stage: str, checkpoint: str,
                      files_per_trigger: int | None = 1) -> DataFrame:
    """Append each new deduplicated, labelled feed line to the stage exactly once."""
    def write(lines: DataFrame, batch_id: int) -> None:
        lines.write.mode("overwrite").parquet(batch_path(stage, batch_id))

    run_deduplicated(spark, source, checkpoint, write, files_per_trigger)
    return read_batches(spark, stage, FEED_LINE_COLUMNS)


def typed_schema(spark: SparkSession) -> DataFrame:
    """An empty frame with the stored layout of deduplicated feed lines."""
    return typed_feed_lines(spark.createDataFrame([], FEED_SCHEMA))


def read_batches(spark: SparkSession, root: str, columns) -> DataFrame:
    """All micro-batch outputs under ``root``; empty when no batch has written yet."""
    stored = read_stage_if_any(spark, root)
    if stored is None:
        stored = spark.createDataFrame([], typed_schema(spark).schema)
    return stored.select(*columns)


def all_lines(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """Labelled extract and feed lines as one set; columns that one of them lacks are null."""
    return extract.unionByName(feed, allowMissingColumns=True)
