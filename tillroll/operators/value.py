"""Segments joined with lifetime value: coverage, value at risk, campaigns and countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.operators.ranks import exact_quantiles
from tillroll.operators.stats import dunn_pairs, kruskal_wallis, mann_whitney_one_to_each

COMBINED_COLUMNS = (
    "customer_id", "country", "recency_days", "frequency", "monetary", "r_score", "f_score",
    "m_score", "rfm_score_sum", "segment", "predicted_purchases_bgnbd", "prob_alive",
    "monetary_value_cal", "predicted_clv_bgnbd_ggf", "clv_coverage", "predicted_clv_final",
)


def combined_value_view(seg: DataFrame, val: DataFrame) -> DataFrame:
    """Segments with predictions, coverage label and the final predicted value.

    Customers without a calibration row have no prediction. Single-purchase
    calibration customers get expected purchases times their calibration
    spend, which is 0 because that spend is 0 for them.
    """
    preds = val.select("customer_id", "predicted_purchases_bgnbd", "prob_alive",
                       "monetary_value_cal", "predicted_clv_bgnbd_ggf",
                       F.lit(True).alias("_has_cal"))
    joined = seg.join(preds, "customer_id", "left")
    coverage = (F.when(F.col("_has_cal").isNull(), F.lit("no_prediction"))
                .when(F.col("predicted_clv_bgnbd_ggf").isNotNull(), F.lit("full_bgnbd_gammagamma"))
                .otherwise(F.lit("approximated_single_purchase")))
    final = (F.when(F.col("_has_cal").isNull(), F.lit(None).cast("double"))
             .when(F.col("predicted_clv_bgnbd_ggf").isNotNull(), F.col("predicted_clv_bgnbd_ggf"))
             .otherwise(F.col("predicted_purchases_bgnbd") * F.col("monetary_value_cal")))
    return joined.withColumns({"clv_coverage": coverage, "predicted_clv_final": final}) \
        .select(*COMBINED_COLUMNS)


def segment_value_summary(comb: DataFrame) -> DataFrame:
    """Per segment: customers, historical revenue, coverage, mean and total predicted value."""
    covered = F.col("predicted_clv_final").isNotNull()
    return comb.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,3)").alias("historical_revenue"),
        F.count_if(covered).alias("clv_coverage_n"),
        (F.count_if(covered) * 100.0 / F.count(F.lit(1))).alias("clv_coverage_pct"),
        F.avg("predicted_clv_final").alias("avg_clv_measured"),
        F.coalesce(F.sum("predicted_clv_final"), F.lit(0.0)).alias("total_clv_measured"))


def value_mismatches(comb: DataFrame) -> DataFrame:
    """Fully modelled customers whose historical and predicted value disagree (four groups)."""
    full = comb.where(F.col("clv_coverage") == "full_bgnbd_gammagamma")
    qm = exact_quantiles(full, "monetary", [0.5, 0.75], name="_qm").select("_qm")
    qv = exact_quantiles(full, "predicted_clv_final", [0.25, 0.75], name="_qv").select("_qv")
    m = F.col("monetary").cast("double")
    v = F.col("predicted_clv_final")
    groups = [
        ("high_historical_declining_recency", (m > F.col("_qm")[1]) & (F.col("r_score") <= 2)),
        ("low_historical_high_predicted", (m < F.col("_qm")[0]) & (v > F.col("_qv")[1])),
        ("high_rfm_low_clv", (F.col("rfm_score_sum") >= 12) & (v < F.col("_qv")[0])),
        ("low_rfm_high_clv", (F.col("rfm_score_sum") <= 6) & (v > F.col("_qv")[1])),
    ]
    flagged = full.crossJoin(F.broadcast(qm)).crossJoin(F.broadcast(qv)).withColumn(
        "_groups", F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in groups]),
                            lambda g: g.isNotNull()))
    return flagged.select(F.explode("_groups").alias("mismatch_group"), "customer_id", "segment",
                          "monetary", "rfm_score_sum", "predicted_clv_final")


def with_risk_cap(comb: DataFrame, at_risk: Sequence[str] = config.AT_RISK_SEGMENTS,
                  cap_quantile: float = 0.99) -> DataFrame:
    """Add is_at_risk, the cap (quantile of predicted value over covered rows) and capped value."""
    cap = exact_quantiles(comb, "predicted_clv_final", [cap_quantile], name="_c") \
        .select(F.col("_c")[0].alias("cap"))
    v = F.col("predicted_clv_final")
    return (comb.join(F.broadcast(cap), on=F.lit(True), how="left")
            .withColumns({
                "is_at_risk": F.col("segment").isin(*at_risk),
                "clv_winsorized": F.when(v.isNull(), F.lit(None).cast("double"))
                .when(v > F.col("cap"), F.col("cap")).otherwise(v)}))


def revenue_at_risk(comb: DataFrame, at_risk: Sequence[str] = config.AT_RISK_SEGMENTS,
                    cap_quantile: float = 0.99) -> DataFrame:
    """Historical and predicted value held by at-risk segments, raw and capped."""
    x = with_risk_cap(comb, at_risk, cap_quantile)
    risk = F.col("is_at_risk")
    covered = F.col("predicted_clv_final").isNotNull()
    a = x.agg(
        F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(38,3)").alias("total_historical_revenue"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(risk).alias("at_risk_population_size"),
        F.coalesce(F.sum(F.when(risk, F.col("monetary"))), F.lit(0)).cast("decimal(38,3)")
        .alias("at_risk_historical_revenue"),
        F.count_if(risk & covered).alias("at_risk_clv_coverage_n"),
        F.coalesce(F.sum("predicted_clv_final"), F.lit(0.0)).alias("total_predicted_future_value"),
        F.coalesce(F.sum(F.when(risk, F.col("predicted_clv_final"))), F.lit(0.0))
        .alias("revenue_at_risk_raw"),
        F.max("cap").alias("winsorize_cap_99pct"),
        F.coalesce(F.sum(F.when(risk, F.col("clv_winsorized"))), F.lit(0.0))
        .alias("revenue_at_risk_winsorized"),
        F.coalesce(F.sum("clv_winsorized"), F.lit(0.0)).alias("total_predicted_winsorized"))

    def pct(num, den):
        return F.try_divide(F.col(num).cast("double") * 100.0, F.col(den).cast("double"))

    return a.select(
        "total_historical_revenue", "at_risk_population_size",
        pct("at_risk_population_size", "_n").alias("at_risk_population_pct"),
        "at_risk_historical_revenue",
        pct("at_risk_historical_revenue", "total_historical_revenue")
        .alias("at_risk_historical_pct_of_total"),
        "at_risk_clv_coverage_n",
        pct("at_risk_clv_coverage_n", "at_risk_population_size").alias("at_risk_clv_coverage_pct"),
        "total_predicted_future_value", "revenue_at_risk_raw",
        pct("revenue_at_risk_raw", "total_predicted_future_value")
        .alias("revenue_at_risk_pct_of_predicted_raw"),
        "winsorize_cap_99pct", "revenue_at_risk_winsorized", "total_predicted_winsorized",
        pct("revenue_at_risk_winsorized", "total_predicted_winsorized")
        .alias("revenue_at_risk_pct_of_predicted_winsorized"))


def model_at_risk(comb: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Modelled customers whose probability of being active is below the threshold."""
    covered = comb.where(F.col("prob_alive").isNotNull())
    return covered.agg(
        F.count(F.lit(1)).alias("n_covered"),
        F.count_if(F.col("prob_alive") < threshold).alias("n_below")).select(
        "n_covered", "n_below",
        F.try_divide(F.col("n_below") * 100.0, F.col("n_covered").cast("double")).alias("pct_below"))


STRATEGIES = ("A_target_everyone", "B_target_all_at_risk", "C_target_high_value_at_risk")


def campaign_audiences(comb: DataFrame, high_value: float = 0.75) -> DataFrame:
    """Members of the three campaigns: everyone, all at risk, high-value at risk."""
    x = with_risk_cap(comb)
    at_risk_vals = x.where(F.col("is_at_risk") & F.col("clv_winsorized").isNotNull())
    thr = exact_quantiles(at_risk_vals, "clv_winsorized", [high_value], name="_t") \
        .select(F.col("_t")[0].alias("_threshold"))
    x = x.join(F.broadcast(thr), on=F.lit(True), how="left")
    member = F.array(
        F.lit(STRATEGIES[0]),
        F.when(F.col("is_at_risk"), F.lit(STRATEGIES[1])),
        F.when(F.col("is_at_risk") & (F.col("clv_winsorized") >= F.col("_threshold")),
               F.lit(STRATEGIES[2])))
    return (x.withColumn("_s", F.filter(member, lambda s: s.isNotNull()))
            .select(F.explode("_s").alias("strategy"), "customer_id", "segment", "is_at_risk",
                    "clv_winsorized"))


def campaign_economics(audiences: DataFrame, rates: Sequence[float] = (0.10, 0.20, 0.30),
                       cost_per_contact: float = 5.0) -> DataFrame:
    """Cost, expected recovered value, net value and ROI per strategy and win-back rate."""
    spark = audiences.sparkSession
    per = audiences.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("is_at_risk"), F.col("clv_winsorized"))), F.lit(0.0))
        .alias("_value"))
    grid = spark.createDataFrame([(s, float(r)) for s in STRATEGIES for r in rates],
                                 "strategy string, win_back_rate double")
    out = grid.join(per, "strategy", "left").select(
        "strategy", "win_back_rate",
        F.coalesce("_n", F.lit(0)).cast("long").alias("customers_targeted"),
        (F.coalesce("_n", F.lit(0)) * float(cost_per_contact)).cast("double").alias("campaign_cost"),
        (F.col("win_back_rate") * F.coalesce("_value", F.lit(0.0))).alias("expected_recovered_value"))
    net = F.col("expected_recovered_value") - F.col("campaign_cost")
    return out.withColumns({
        "expected_net_value": net,
        "roi": F.when(F.col("campaign_cost") != 0, net / F.col("campaign_cost"))})


def campaign_results(audiences: DataFrame, later_sales: DataFrame, expected_rate: float = 0.20,
                     cost_per_contact: float = 5.0) -> DataFrame:
    """What each audience bought afterwards, beside the value expected at ``expected_rate``.

    ``later_sales`` are sale lines after the audiences were drawn. Only at-risk members
    count as won back; returns are not netted. Strategies without members keep a row.
    """
    bought = (later_sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.sum("line_value").alias("_bought")))
    risk = F.col("is_at_risk")
    back = risk & F.col("_bought").isNotNull()
    seen = (audiences.join(bought, "customer_id", "left").groupBy("strategy")
            .agg(F.count_if(risk).alias("at_risk_targeted"), F.count_if(back).alias("won_back"),
                 F.sum(F.when(back, F.col("_bought"))).alias("recovered_revenue")))
    plan = campaign_economics(audiences, (expected_rate,), cost_per_contact)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    net = F.col("recovered_revenue").cast("double") - F.col("campaign_cost")
    return (plan.join(seen, "strategy", "left")
            .select("strategy", "customers_targeted", count("at_risk_targeted"), count("won_back"),
                    F.coalesce("recovered_revenue", F.lit(0)).cast("decimal(38,3)")
                    .alias("recovered_revenue"), "expected_recovered_value", "campaign_cost")
            .select("strategy", "customers_targeted", "at_risk_targeted", "won_back",
                    F.try_divide(F.col("won_back") * 100.0, F.col("at_risk_targeted"))
                    .alias("win_back_pct"), "recovered_revenue", "expected_recovered_value",
                    "campaign_cost", net.alias("net_value"),
                    F.try_divide(net, F.col("campaign_cost")).alias("roi")))


def top_at_risk_targets(audiences: DataFrame, comb: DataFrame, k: int = 10) -> DataFrame:
    """The k at-risk customers with positive history and the highest capped value."""
    members = audiences.where(F.col("strategy") == STRATEGIES[1]).select("customer_id",
                                                                        "clv_winsorized")
    cand = (members.join(comb.select("customer_id", "segment", "recency_days", "frequency",
                                     "monetary"), "customer_id")
            .where(F.col("clv_winsorized").isNotNull() & (F.col("monetary") > 0)))
    # A top-k report: the limit is the feature; ties break on customer id.
    top = cand.orderBy(F.col("clv_winsorized").desc(), F.col("customer_id").asc()).limit(k)
    # The window spans the k rows left after the limit.
    order = Window.orderBy(F.col("clv_winsorized").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(order).alias("rank"),
        "customer_id", "segment", "recency_days", "frequency", "monetary", "clv_winsorized")


def overview_kpis(rfm: DataFrame, customers: DataFrame, active_days: int = 90) -> DataFrame:
    """RFM customers, their revenue, all orders, revenue per sale order, share active."""
    r = rfm.agg(F.count(F.lit(1)).alias("total_customers"),
                F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(38,3)").alias("total_revenue"),
                F.count_if(F.col("recency_days") <= active_days).alias("_active"))
    c = customers.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_orders"),
                      F.sum("sale_order_count").alias("_sale_orders"))
    return r.crossJoin(c).select(
        "total_customers", "total_revenue", "total_orders",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("_sale_orders").cast("double"))
        .alias("aov"),
        F.try_divide(F.col("_active") * 100.0, F.col("total_customers").cast("double"))
        .alias("pct_active_90d"))


def country_groups(rfm: DataFrame, customers: DataFrame, min_customers: int = 30,
                   active_days: int = 90) -> DataFrame:
    """RFM customers with their country group (small countries pooled) and activity flag."""
    counts = rfm.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    return (rfm.join(counts, "country", "left")
            .join(customers.select("customer_id", "order_count"), "customer_id", "left")
            .select("customer_id", "country",
                    F.when(F.col("_n") >= min_customers, F.col("country"))
                    .otherwise(F.lit(config.OTHER_COUNTRIES)).alias("country_group"),
                    (F.col("recency_days") <= active_days).alias("is_recently_active"),
                    "recency_days", "frequency", "monetary", "order_count"))


def country_summary(groups: DataFrame, comb: DataFrame) -> DataFrame:
    """Per country group: customers, orders, revenue, means, activity and prediction coverage."""
    x = groups.join(comb.select("customer_id", "predicted_clv_final"), "customer_id", "left")
    covered = F.col("predicted_clv_final").isNotNull()
    a = x.groupBy("country_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_orders"),
        F.sum("monetary").cast("decimal(38,3)").alias("total_revenue"),
        F.avg("recency_days").alias("avg_recency_days"), F.avg("frequency").alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        (F.count_if(F.col("is_recently_active")) * 100.0 / F.count(F.lit(1)))
        .alias("pct_recently_active"),
        (F.count_if(covered) * 100.0 / F.count(F.lit(1))).alias("clv_coverage_pct"),
        F.avg("predicted_clv_final").alias("avg_clv_measured"))
    return a.select("country_group", "customers", "total_orders", "total_revenue",
                    F.try_divide(F.col("total_revenue").cast("double"),
                                 F.col("total_orders").cast("double")).alias("avg_order_value"),
                    "avg_recency_days", "avg_frequency", "avg_monetary", "pct_recently_active",
                    "clv_coverage_pct", "avg_clv_measured")


def _qualifying(groups: DataFrame, min_customers: int, metrics: Sequence[str]) -> DataFrame:
    """Customers of countries with enough of them, one row per metric: country, metric and x."""
    counts = groups.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    rows = groups.join(counts.where(F.col("_n") >= min_customers), "country")
    return rows.select("country", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics
    ])).alias("_m")).select("country", "_m.metric", "_m.x")


def country_tests(groups: DataFrame, min_customers: int = 30,
                  metrics: Sequence[str] = ("recency_days", "monetary")) -> DataFrame:
    """Kruskal-Wallis across qualifying countries and Mann-Whitney of the largest against each."""
    spark = groups.sparkSession
    long = _qualifying(groups, min_customers, metrics)
    top = (groups.where(F.col("country").isNotNull()).groupBy("country").count()
           .where(F.col("count") >= min_customers).orderBy(F.desc("count"), "country").first())
    largest = top["country"] if top else None
    kw = kruskal_wallis(long, "x", "country", by=["metric"]).select("metric", "statistic",
                                                                     "p_value")
    mw = mann_whitney_one_to_each(long, "x", "country", largest, by=["metric"]).select(
        F.lit("mann_whitney").alias("test"), "metric",
        F.lit(largest).cast("string").alias("group_a"), F.col("country").alias("group_b"),
        F.col("u_statistic").alias("statistic"), "p_value")
    wanted = spark.createDataFrame([(m,) for m in metrics], "metric string")
    kw_full = (wanted.join(kw, "metric", "left")
               .select(F.lit("kruskal_wallis").alias("test"), "metric",
                       F.lit(None).cast("string").alias("group_a"), F.lit("*").alias("group_b"),
                       "statistic", "p_value"))
    return kw_full.unionByName(mw)


def country_overlaps(groups: DataFrame, min_customers: int = 30,
                     metrics: Sequence[str] = ("recency_days", "monetary")) -> DataFrame:
    """Dunn's test of every two qualifying countries; ``overlap`` where it can't tell them apart.

    z, p_adjusted and overlap are null for a metric whose values are all equal.
    """
    pairs = dunn_pairs(_qualifying(groups, min_customers, metrics), "x", "country", by=["metric"])
    return pairs.select("metric", F.col("group_a").alias("country_a"),
                        F.col("group_b").alias("country_b"), "z", "p_adjusted",
                        (F.col("p_adjusted") >= 0.05).alias("overlap"))
