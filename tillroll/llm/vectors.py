"""Jobs on embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import whitening
from tillroll.llm.tables import read_table

COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, "
           "explained double, identity_error double")


def whiten_embeddings(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Whitened components of every usable embedding, one row each."""
    stored = read_table(spark, data_dir, "embeddings").where(whitening.is_usable(F.col("embedding")))
    rows = stored.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x"))
    model = whitening.fit_whitening(rows.select("x"), components)
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], COLUMNS)
    explained = F.lit([float(v) for v in model.eigenvalues / model.trace])
    found = rows.select("vec_id", whitening.whiten(model, F.col("x")).alias("found"))
    return (found.select("vec_id", "found.deviation",
                         F.posexplode("found.components").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
