"""Checks of the RFM table and the segments: shape, audits, profiles and rank tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import is_type
from tillroll.operators.ranks import exact_quantiles
from tillroll.operators.stats import dunn_pairs, kruskal_wallis, levene, mann_whitney

RFM_METRICS = ("recency_days", "frequency", "monetary")
SEGMENT_METRICS = ("recency_days", "frequency", "monetary", "active_months")


def long_metrics(df: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., metric, x) with one row per input row and metric."""
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics
    ])).alias("_m")).select(*keep, "_m.metric", "_m.x")


def rfm_shape(rfm: DataFrame, metrics: Sequence[str] = RFM_METRICS) -> DataFrame:
    """Population skewness and excess kurtosis per metric; null when the variance is 0."""
    long = long_metrics(rfm, metrics)
    return long.groupBy("metric").agg(
        F.when(F.var_pop("x") > 0, F.skewness("x")).alias("skewness"),
        F.when(F.var_pop("x") > 0, F.kurtosis("x")).alias("excess_kurtosis"))


def negative_monetary_audit(rfm: DataFrame, txn: DataFrame,
                            manual_code: str = config.MANUAL_CODE) -> DataFrame:
    """Customers with negative value: how many are driven by returns on the manual code."""
    neg = rfm.where(F.col("monetary") < 0).select("customer_id", "monetary")
    canc = (txn.where(is_type(config.CANCELLATION))
            .join(neg.select("customer_id"), "customer_id", "left_semi")
            .groupBy("customer_id")
            .agg((-F.sum("line_value")).alias("_returned"),
                 (-F.coalesce(F.sum(F.when(F.col("stock_code") == manual_code,
                                           F.col("line_value"))), F.lit(0))).alias("_manual")))
    per = neg.join(canc, "customer_id", "left")
    driven = (F.col("_returned") > 0) & (F.col("_manual") / F.col("_returned") > 0.5)
    total = rfm.agg(F.sum("monetary").alias("_all"))
    a = per.agg(F.count(F.lit(1)).alias("n_negative"),
                F.count_if(F.coalesce(driven, F.lit(False))).alias("n_manual_driven"),
                F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(38,3)")
                .alias("total_negative_monetary"))
    return a.crossJoin(total).select(
        "n_negative", "n_manual_driven",
        F.coalesce(F.try_divide(F.col("n_manual_driven") * 100.0,
                                F.col("n_negative").cast("double")), F.lit(0.0))
        .alias("pct_manual_driven"),
        "total_negative_monetary",
        F.try_divide(F.col("total_negative_monetary").cast("double") * 100.0,
                     F.col("_all").cast("double")).alias("pct_of_total_net_revenue"))


def returns_comparison(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who ever cancelled against those who never did."""
    spark = rfm.sparkSession
    j = rfm.join(customers.select("customer_id", "cancellation_order_count"), "customer_id", "left") \
        .withColumn("_with", F.coalesce(F.col("cancellation_order_count") > 0, F.lit(False)))
    long = long_metrics(j, RFM_METRICS, ["_with"])
    share = j.agg((F.count_if(F.col("_with")) * 100.0 / F.count(F.lit(1))).alias("pct_with_returns"))
    medians = exact_quantiles(long, "x", [0.5], ["metric", "_with"], name="_q")
    med = medians.groupBy("metric").agg(
        F.max(F.when(F.col("_with"), F.col("_q")[0])).alias("median_with"),
        F.max(F.when(~F.col("_with"), F.col("_q")[0])).alias("median_without"))
    tests = mann_whitney(long.where(F.col("metric") != "recency_days"), "x", "_with", True,
                         by=["metric"]).select("metric", F.col("u_statistic").alias("mann_whitney_u"),
                                               F.col("p_value").alias("mann_whitney_p"))
    wanted = spark.createDataFrame([(m,) for m in RFM_METRICS], "metric string")
    return (wanted.crossJoin(share).join(med, "metric", "left").join(tests, "metric", "left")
            .select("metric", "pct_with_returns", "median_with", "median_without",
                    "mann_whitney_u", "mann_whitney_p"))


def single_purchase_profile(rfm: DataFrame) -> DataFrame:
    """One-order customers against repeat buyers: count, share and medians."""
    g = rfm.withColumn("_single", F.col("frequency") == 1) \
        .where(F.col("frequency") >= 1)
    long = long_metrics(g, ("recency_days", "monetary"), ["_single"])
    q = exact_quantiles(long, "x", [0.5], ["metric", "_single"], name="_q")

    def pick(metric, single):
        return F.max(F.when((F.col("metric") == metric) & (F.col("_single") == single),
                            F.col("_q")[0]))

    med = q.agg(pick("recency_days", True).alias("median_recency_single"),
                pick("recency_days", False).alias("median_recency_multi"),
                pick("monetary", True).alias("median_monetary_single"),
                pick("monetary", False).alias("median_monetary_multi"))
    counts = rfm.agg(F.count_if(F.col("frequency") == 1).alias("n_single"),
                     F.count(F.lit(1)).alias("_n"))
    return counts.join(med, on=F.lit(True), how="left").select(
        "n_single", F.try_divide(F.col("n_single") * 100.0, F.col("_n").cast("double"))
        .alias("pct_single"),
        "median_recency_single", "median_recency_multi", "median_monetary_single",
        "median_monetary_multi")


def extreme_customers(rfm: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest and the k with the lowest value; ties by id."""
    cols = ["customer_id", "monetary", "frequency", "recency_days", "country"]
    # Top-k reports: the limits are the feature; each window spans k rows.
    hi = rfm.select(*cols).orderBy(F.col("monetary").desc(), "customer_id").limit(k)
    lo = rfm.select(*cols).orderBy(F.col("monetary").asc(), "customer_id").limit(k)
    hi = hi.select(F.lit("highest").alias("side"), F.row_number().over(
        Window.orderBy(F.col("monetary").desc(), "customer_id")).alias("rank"), *cols)
    lo = lo.select(F.lit("lowest").alias("side"), F.row_number().over(
        Window.orderBy(F.col("monetary").asc(), "customer_id")).alias("rank"), *cols)
    return hi.unionByName(lo).select("side", "rank", "customer_id", "monetary", "frequency",
                                     "recency_days", "country")


def segment_long(seg: DataFrame, customers: DataFrame) -> DataFrame:
    j = seg.join(customers.select("customer_id", "active_months"), "customer_id", "left")
    return long_metrics(j, SEGMENT_METRICS, ["segment"])


def segment_variance_test(seg: DataFrame, customers: DataFrame) -> DataFrame:
    spark = seg.sparkSession
    res = levene(segment_long(seg, customers), "x", "segment", by=["metric"])
    wanted = spark.createDataFrame([(m,) for m in SEGMENT_METRICS], "metric string")
    return (wanted.join(res, "metric", "left")
            .select("metric", "statistic", "p_value",
                    (F.col("p_value") >= 0.05).alias("equal_variance")))


def segment_difference_test(seg: DataFrame, customers: DataFrame) -> DataFrame:
    spark = seg.sparkSession
    res = kruskal_wallis(segment_long(seg, customers), "x", "segment", by=["metric"])
    wanted = spark.createDataFrame([(m,) for m in SEGMENT_METRICS], "metric string")
    return (wanted.join(res, "metric", "left")
            .select("metric", "statistic", "p_value",
                    (F.col("p_value") < 0.05).alias("significant")))


def segment_overlaps(seg: DataFrame, customers: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Segment pairs that Dunn's test with Bonferroni adjustment cannot tell apart."""
    pairs = dunn_pairs(segment_long(seg, customers), "x", "segment", by=["metric"])
    return (pairs.where(F.col("p_adjusted") >= alpha)
            .select("metric", F.col("group_a").alias("segment_a"),
                    F.col("group_b").alias("segment_b"), "z", "p_adjusted"))
