"""Jobs on products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import affinity
from tillroll.plans import stages


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes bought together in one invoice more often than by chance."""
    return affinity.product_affinity(stages.Chain(spark, data_dir).classified)
