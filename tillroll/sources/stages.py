"""Stage tables: intermediate results stored as Parquet between jobs, or within one.

Writes to a stage overwrite the whole location, so rerunning a job after a stop
replaces its earlier output rather than appending to it. Tables that only one job
needs lie in a folder of the running application.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir


def write_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store ``df`` at ``path``, replacing any earlier content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Reload a stored stage table."""
    return spark.read.parquet(path)


def _located(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as Spark resolves them."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, store = _located(spark, path)
    return store.exists(place)


def read_stage_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored stage table, or None where nothing has been stored yet.

    A folder without data, as an interrupted write leaves it, counts as nothing.
    Any other error, such as a store that can't be reached, is raised.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _private_root(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/tillroll-tables/{spark.sparkContext.applicationId}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and continue from it.

    Used for tables that several branches of one job reuse: it computes them once
    and cuts the lineage, so a lost executor never replays the scan behind them
    (an RDD checkpoint of an uncached plan would run it twice).
    """
    path = f"{_private_root(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def drop_private_tables(spark: SparkSession) -> None:
    """Delete what ``materialize`` has stored in this application.

    Call it when the results of earlier jobs have been written or collected; a
    DataFrame that still reads such a table can't be used afterwards.
    """
    place, store = _located(spark, _private_root(spark))
    store.delete(place, True)
