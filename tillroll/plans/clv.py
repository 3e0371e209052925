"""Lifetime-value jobs: calibration, fits, scoring, baseline and holdout validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CALENDAR, PUBLISHED_CLV, Calendar, ClvParams
from tillroll.operators import clv as clv_ops
from tillroll.operators import fitting
from tillroll.plans import stages
from tillroll.session import stage_path
from tillroll.sources import read_stage, write_stage
from tillroll.sources.stages import read_stage_if_any


def calibration_holdout(spark: SparkSession, data_dir: str,
                        calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return stages.Chain(spark, data_dir, calendar).calibration


def fit_bgnbd(spark: SparkSession, data_dir: str,
              calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return fitting.fit_bgnbd(stages.Chain(spark, data_dir, calendar).calibration).to_frame(spark)


def fit_gamma_gamma(spark: SparkSession, data_dir: str,
                    calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return fitting.fit_gamma_gamma(stages.Chain(spark, data_dir, calendar).calibration).to_frame(spark)


def score_clv_pinned(spark: SparkSession, data_dir: str,
                     params: ClvParams = PUBLISHED_CLV,
                     calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Score every calibration customer with fixed model parameters."""
    return (clv_ops.score_clv(stages.Chain(spark, data_dir, calendar).calibration, params, calendar.horizon_days)
            .select("customer_id", "prob_alive", "predicted_purchases_bgnbd",
                    "predicted_avg_value_ggf", "predicted_clv_bgnbd_ggf"))


def baseline_clv(spark: SparkSession, data_dir: str,
                 calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    return clv_ops.baseline_clv(stages.Chain(spark, data_dir, calendar).calibration, calendar.horizon_days) \
        .select("customer_id", "baseline_clv")


def holdout_actuals(spark: SparkSession, data_dir: str,
                    calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    chain = stages.Chain(spark, data_dir, calendar)
    return clv_ops.holdout_actuals(chain.modelled_sales, chain.calibration)


def validation_table(chain: stages.Chain, params: ClvParams) -> DataFrame:
    """Calibration rows scored with ``params``, with the baseline and holdout actuals."""
    cal = chain.calibration
    scored = clv_ops.baseline_clv(clv_ops.score_clv(cal, params, chain.calendar.horizon_days), chain.calendar.horizon_days)
    actual = clv_ops.holdout_actuals(chain.modelled_sales, cal)
    return scored.join(actual, "customer_id", "left")


def fitted_params(chain: stages.Chain) -> tuple[ClvParams, DataFrame]:
    """Fit both models; fail with a clear error when either fit does not converge."""
    cal = chain.calibration
    bg = fitting.fit_bgnbd(cal)
    gg = fitting.fit_gamma_gamma(cal)
    table = bg.to_frame(chain.spark).withColumn("model", F.lit("bgnbd")).unionByName(
        gg.to_frame(chain.spark).withColumn("model", F.lit("gamma_gamma")))
    if not bg.converged:
        raise RuntimeError(f"BG/NBD fit did not converge: {bg.as_dict()}")
    if not gg.converged:
        raise RuntimeError(f"Gamma-Gamma fit did not converge: {gg.as_dict()}")
    return ClvParams(**bg.as_dict(), **gg.as_dict()), table


def stored_params(chain: stages.Chain) -> ClvParams:
    """The parameters that ``build_clv_validation`` stored; fitted and stored if there are none.

    That job replaces them. Raises when the stored fit did not converge.
    """
    path = stage_path(chain.spark, chain.data_dir, "clv_parameters")
    table = read_stage_if_any(chain.spark, path)
    if table is None:
        params, table = fitted_params(chain)
        write_stage(table, path)
        return params
    rows = table.collect()
    if not all(r["converged"] for r in rows):
        raise RuntimeError(f"the stored fit in {path} did not converge")
    return ClvParams(**{r["param"]: r["estimate"] for r in rows})


VALIDATION_COLUMNS = (
    "customer_id", "frequency_cal", "recency_cal", "T_cal", "monetary_value_cal",
    "predicted_purchases_bgnbd", "prob_alive", "predicted_avg_value_ggf",
    "predicted_clv_bgnbd_ggf", "baseline_clv", "actual_holdout_orders", "actual_holdout_revenue",
)


def build_clv_validation(spark: SparkSession, data_dir: str,
                         calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Fit both models on the calibration rows, score, validate and store the results.

    Stores the parameter table (estimates, standard errors, converged flag),
    the calibration table and the scored validation table; stops with an error
    before scoring when a fit does not converge.
    """
    chain = stages.Chain(spark, data_dir, calendar)
    cal = chain.calibration
    params, table = fitted_params(chain)
    write_stage(table, stage_path(spark, data_dir, "clv_parameters"))
    write_stage(cal, stage_path(spark, data_dir, "calibration"))
    path = stage_path(spark, data_dir, "clv_validation")
    write_stage(validation_table(chain, params).select(*VALIDATION_COLUMNS), path)
    return read_stage(spark, path)


def _pinned_long(chain: stages.Chain) -> DataFrame:
    from tillroll.operators.evaluation import predictions_long
    return predictions_long(validation_table(chain, PUBLISHED_CLV))


def purchase_count_errors(spark: SparkSession, data_dir: str,
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    from tillroll.operators.evaluation import purchase_count_errors as _errors
    return _errors(validation_table(stages.Chain(spark, data_dir, calendar), PUBLISHED_CLV))


def clv_ranking_quality(spark: SparkSession, data_dir: str,
                        calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    from tillroll.operators.evaluation import ranking_quality
    return ranking_quality(_pinned_long(stages.Chain(spark, data_dir, calendar)))


def clv_error_metrics(spark: SparkSession, data_dir: str,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    from tillroll.operators.evaluation import error_metrics
    return error_metrics(_pinned_long(stages.Chain(spark, data_dir, calendar)))


def decile_capture(spark: SparkSession, data_dir: str,
                   calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    from tillroll.operators.evaluation import decile_capture as _deciles
    return _deciles(_pinned_long(stages.Chain(spark, data_dir, calendar)))


def capture_ceiling(spark: SparkSession, data_dir: str,
                    calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    from tillroll.operators.evaluation import capture_ceiling as _ceiling
    return _ceiling(validation_table(stages.Chain(spark, data_dir, calendar), PUBLISHED_CLV))


def clv_independence_check(spark: SparkSession, data_dir: str,
                           calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rank correlation of order count with average order value among repeat buyers."""
    from tillroll.operators.stats import spearman
    cust = stages.Chain(spark, data_dir, calendar).customers.where(F.col("sale_order_count") > 1)
    return spearman(cust, "sale_order_count", "average_order_value").select(
        "n", F.col("rho").alias("spearman_rho"), F.col("p_value").alias("spearman_p"))


def clv_model_quality(spark: SparkSession, data_dir: str,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Assess maximum-likelihood predictions on the holdout: errors, ranking and capture."""
    chain = stages.Chain(spark, data_dir, calendar)
    from tillroll.operators import evaluation as ev
    params, _ = fitted_params(chain)
    val = stages.materialize(validation_table(chain, params))
    pc = ev.purchase_count_errors(val)
    model = ev.predictions_long(val, {"model": "predicted_clv_bgnbd_ggf"})
    err = ev.error_metrics(model)
    rank = ev.ranking_quality(model).drop("n")
    top = ev.decile_capture(model).where(F.col("decile") == 9).select(
        F.col("pct_of_actual_revenue").alias("_top"))
    n_model = model.agg(F.count(F.lit(1)).alias("_nm"))
    row = (pc.crossJoin(err.join(rank, "prediction")
                        .select(F.col("n").alias("_n2"), F.col("mae").alias("_cmae"),
                                F.col("rmse").alias("_crmse"), F.col("mean_bias").alias("_cbias"),
                                F.col("spearman_rho").alias("_crho")))
           .crossJoin(n_model).join(top, on=F.lit(True), how="left"))
    measures = [("purchase_mae", "n", "mae"), ("purchase_rmse", "n", "rmse"),
                ("purchase_bias", "n", "mean_bias"), ("purchase_spearman", "n", "spearman_rho"),
                ("clv_mae", "_n2", "_cmae"), ("clv_rmse", "_n2", "_crmse"),
                ("clv_bias", "_n2", "_cbias"), ("clv_spearman", "_n2", "_crho"),
                ("top_decile_capture_pct", "_nm", "_top")]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(n).cast("long").alias("n"),
                 F.col(v).cast("double").alias("value")) for m, n, v in measures])).alias("_r")
    ).select("_r.*")


def forecast_customer_value(spark: SparkSession, data_dir: str,
                            calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Expected purchases and spend of every customer of extract and feed, from stored parameters.

    Customers first seen in the month of the earliest line are left out, since their
    real first purchase is unknown. The forecast is stored.
    """
    chain = stages.Chain(spark, data_dir, calendar)
    lines = chain.classified.unionByName(stages.delivered_lines(spark, data_dir),
                                         allowMissingColumns=True)
    span = lines.agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last")).first()
    path = stage_path(spark, data_dir, "customer_forecast")
    write_stage(clv_ops.forecast_value(clv_ops.identified_sales(lines), stored_params(chain),
                                       span["first"], span["last"], calendar.horizon_days), path)
    return read_stage(spark, path)
