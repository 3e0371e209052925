"""Holdout validation of lifetime-value predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranks import exact_quantiles
from tillroll.operators.stats import spearman

DEFAULT_PREDICTIONS = {"model": "predicted_clv_bgnbd_ggf", "baseline": "baseline_clv"}


def predictions_long(val: DataFrame, predictions: Mapping[str, str] = DEFAULT_PREDICTIONS,
                     actual: str = "actual_holdout_revenue") -> DataFrame:
    """(customer_id, prediction, value, actual) for every non-null prediction."""
    return (val.select("customer_id", F.col(actual).alias("actual"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("prediction"), F.col(col).cast("double").alias("value"))
        for name, col in predictions.items()])).alias("_p"))
        .select("customer_id", "_p.prediction", "_p.value", "actual")
        .where(F.col("value").isNotNull()))


def error_metrics(long: DataFrame, by=("prediction",)) -> DataFrame:
    """n, MAE, RMSE and mean bias of value against actual per group."""
    err = F.col("value") - F.col("actual").cast("double")
    return long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mean_bias"))


def ranking_quality(long: DataFrame, by=("prediction",)) -> DataFrame:
    """n, Spearman rho and p of value against actual per group."""
    return (spearman(long, "value", "actual", by=list(by))
            .select(*by, "n", F.col("rho").alias("spearman_rho"),
                    F.col("p_value").alias("spearman_p")))


def purchase_count_errors(val: DataFrame) -> DataFrame:
    """Predicted holdout purchases against actual holdout orders over all customers."""
    long = val.select(F.lit("purchases").alias("_g"),
                      F.col("predicted_purchases_bgnbd").cast("double").alias("value"),
                      F.col("actual_holdout_orders").alias("actual"))
    errors = error_metrics(long, by=("_g",))
    ranks = ranking_quality(long, by=("_g",))
    return errors.join(ranks.drop("n"), "_g").drop("_g")


def decile_capture(long: DataFrame) -> DataFrame:
    """Share of actual revenue captured by each predicted decile, per prediction.

    Edges are the 11 interpolated quantiles at i/10 with repeats merged;
    ``decile = max(0, edges strictly below the prediction - 1)``.
    """
    edges = exact_quantiles(long, "value", [i / 10 for i in range(11)], ["prediction"],
                            name="_edges")
    edges = edges.select("prediction", F.array_sort(F.array_distinct("_edges")).alias("_edges"))
    # One edge array per prediction: a table bounded by the number of predictions.
    scored = long.join(F.broadcast(edges), "prediction").withColumn(
        "decile", F.greatest(F.lit(0), F.size(F.filter("_edges", lambda e: e < F.col("value"))) - 1)
        .cast("int"))
    per = scored.groupBy("prediction", "decile").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("actual").cast("decimal(38,3)").alias("actual_revenue"))
    tot = scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("_n"),
                                           F.sum("actual").alias("_rev"))
    return (per.join(tot, "prediction")
            .select("prediction", "decile", "n_customers", "actual_revenue",
                    (F.col("n_customers") * 100.0 / F.col("_n")).alias("pct_of_customers"),
                    F.try_divide(F.col("actual_revenue").cast("double") * 100.0,
                                 F.col("_rev").cast("double")).alias("pct_of_actual_revenue")))


def capture_ceiling(val: DataFrame) -> DataFrame:
    """Top-decile share under a perfect ranking, and the share of repeat buyers with no revenue."""
    repeat = val.where(F.col("frequency_cal") > 0)
    long = repeat.select("customer_id", F.lit("perfect").alias("prediction"),
                         F.col("actual_holdout_revenue").cast("double").alias("value"),
                         F.col("actual_holdout_revenue").alias("actual"))
    deciles = decile_capture(long)
    top = deciles.agg(F.max_by("pct_of_actual_revenue", "decile").alias("perfect_top_decile_pct"))
    base = repeat.agg(F.count(F.lit(1)).alias("n_repeat"),
                      F.try_divide(F.count_if(F.col("actual_holdout_revenue") == 0) * 100.0,
                                   F.count(F.lit(1)).cast("double"))
                      .alias("pct_zero_holdout_revenue"))
    return (base.join(top, on=F.lit(True), how="left")
            .select("n_repeat", "perfect_top_decile_pct", "pct_zero_holdout_revenue"))
