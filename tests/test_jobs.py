"""Jobs over whole tables against plain recomputations with pandas.

The inputs of each recomputation are results that other tests compare with SQL:
customers, segments, the retention matrix and the calibration scores.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tillroll.plans import audit, build, clv, cohorts, compare, ingest, profiling, report, rfm, value
from tillroll.session import stage_path

FIRST_COHORT = pd.Timestamp("2009-12-01").date()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    customers = rfm.customer_table(spark, sf001).toPandas()
    segments = rfm.rfm_segments(spark, sf001).toPandas()
    matrix = cohorts.retention_matrix(spark, sf001).toPandas()
    activity = cohorts.cohort_monthly_activity(spark, sf001).toPandas()
    for frame in (customers, segments):
        for column in frame.columns.intersection(["monetary", "net_revenue"]):
            frame[column] = frame[column].astype(float)
    merged = segments.merge(customers[["customer_id", "active_months", "cancellation_order_count",
                                       "country", "last_purchase_date"]], on="customer_id")
    return {"customers": customers, "segments": merged, "matrix": matrix, "activity": activity}


def correlation(x, y) -> float:
    return np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1]


def rank_sum_test(first, second) -> tuple[float, float]:
    """U of ``first`` and its two-sided p by the normal approximation with ties."""
    pooled = pd.Series([*first, *second], dtype=float)
    n1, n2 = len(first), len(second)
    n = n1 + n2
    u = pooled.rank()[:n1].sum() - n1 * (n1 + 1) / 2
    ties = (pooled.value_counts() ** 3 - pooled.value_counts()).sum()
    spread = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / spread
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def exact_rank_sum_p(first, second) -> float:
    """Two-sided p by counting all ways to choose the first group's ranks."""
    ranks = pd.Series([*first, *second], dtype=float).rank()
    n1 = len(first)
    own = ranks[:n1].sum()
    centre = n1 * (len(ranks) + 1) / 2
    sums = [sum(c) for c in itertools.combinations(range(1, len(ranks) + 1), n1)]
    return sum(abs(s - centre) >= abs(own - centre) - 1e-9 for s in sums) / len(sums)


def month_one(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix[(matrix["month_offset"] == 1) & matrix["retention_pct"].notna()
                  & (matrix["cohort_month"] != FIRST_COHORT)]


def test_independence_of_frequency_and_value(spark, sf001, tables):
    repeat = tables["customers"].query("sale_order_count > 1")
    row = clv.clv_independence_check(spark, sf001).first()
    assert row["n"] == len(repeat)
    assert row["spearman_rho"] == pytest.approx(
        correlation(repeat["sale_order_count"], repeat["average_order_value"]))


def test_prediction_quality(spark, sf001):
    scored = clv.score_clv_pinned(spark, sf001).toPandas().set_index("customer_id")
    scored["baseline"] = clv.baseline_clv(spark, sf001).toPandas().set_index("customer_id")
    actual = clv.holdout_actuals(spark, sf001).toPandas().set_index("customer_id").astype(float)
    error = scored["predicted_purchases_bgnbd"] - actual["actual_holdout_orders"]
    row = clv.purchase_count_errors(spark, sf001).first()
    assert (row["n"], row["mae"], row["rmse"], row["mean_bias"]) == pytest.approx(
        (len(error), error.abs().mean(), math.sqrt((error ** 2).mean()), error.mean()))
    ranking = {r["prediction"]: r for r in clv.clv_ranking_quality(spark, sf001).collect()}
    for name, column in (("model", "predicted_clv_bgnbd_ggf"), ("baseline", "baseline")):
        known = scored[column].dropna().astype(float)
        assert ranking[name]["n"] == len(known)
        assert ranking[name]["spearman_rho"] == pytest.approx(
            correlation(known, actual.loc[known.index, "actual_holdout_revenue"]))


def test_fitted_validation_is_consistent(spark, sf001):
    stored = clv.build_clv_validation(spark, sf001).toPandas()
    quality = {r["measure"]: r["value"] for r in clv.clv_model_quality(spark, sf001).collect()}
    error = (stored["predicted_purchases_bgnbd"] - stored["actual_holdout_orders"]).astype(float)
    assert quality["purchase_mae"] == pytest.approx(error.abs().mean(), rel=1e-6)
    combined = value.combined_value_view(spark, sf001).toPandas()
    coverage = combined["clv_coverage"].value_counts()
    modelled = stored[stored["customer_id"].isin(combined["customer_id"])]
    assert coverage["full_bgnbd_gammagamma"] == (modelled["frequency_cal"] > 0).sum()
    assert coverage.sum() == len(combined)


def test_cohort_age(spark, sf001, tables):
    cohort = tables["activity"].query("month_offset == 0")[["customer_id", "cohort_month"]]
    joined = tables["segments"].merge(cohort, on="customer_id").query("cohort_month != @FIRST_COHORT")
    per = joined.groupby("cohort_month").agg(
        champions=("segment", lambda s: (s == "Champions").mean()), money=("monetary", "mean"))
    age = [-m.toordinal() for m in per.index]
    row = {r["sample"]: r for r in cohorts.cohort_age_confound(spark, sf001).collect()}["all"]
    assert row["n"] == len(per)
    assert row["corr_champions"] == pytest.approx(correlation(age, per["champions"].to_numpy()))
    assert row["corr_monetary"] == pytest.approx(correlation(age, per["money"].to_numpy()))


def test_retention_statistics(spark, sf001, tables):
    m1 = month_one(tables["matrix"])
    holiday = m1["cohort_month"].map(lambda d: d.month in (10, 11, 12))
    first, second = m1[holiday]["retention_pct"], m1[~holiday]["retention_pct"]
    row = cohorts.retention_season_test(spark, sf001).first()
    u, p = rank_sum_test(first, second)
    if min(len(first), len(second)) <= 8 and m1["retention_pct"].is_unique:
        p = exact_rank_sum_p(first, second)
    assert (row["n_holiday"], row["n_other"]) == (len(first), len(second))
    assert (row["u_statistic"], row["p_value"]) == pytest.approx((u, p))
    trend = {r["month_offset"]: r for r in cohorts.retention_trend_test(spark, sf001).collect()}
    assert trend[1]["spearman_rho"] == pytest.approx(correlation(
        [d.toordinal() for d in m1["cohort_month"]], m1["retention_pct"].to_numpy()))
    wide = tables["matrix"].pivot(index="cohort_month", columns="month_offset", values="retention_pct")
    pairs = wide.drop(FIRST_COHORT)[[1, 12]].dropna()
    change = (pairs[1] - pairs[12])[lambda d: d != 0]
    ranks = change.abs().rank()
    decay = cohorts.retention_decay_test(spark, sf001).first()
    assert decay["n_cohorts"] == len(pairs)
    assert decay["statistic"] == min(ranks[change > 0].sum(), ranks[change < 0].sum())


def test_retention_check_finds_a_wrong_cell(spark, sf001):
    from pyspark.sql import functions as F

    from tillroll.operators.cohorts import retention_check
    from tillroll.plans.stages import Chain
    assert all(r["passed"] for r in cohorts.retention_check(spark, sf001).collect())
    chain = Chain(spark, sf001)
    wrong = chain.retention.withColumn("active_customers", F.when(
        (F.col("month_offset") == 3) & (F.col("cohort_month") == "2010-03-01"),
        F.col("active_customers") + 1).otherwise(F.col("active_customers")))
    found = {r["check"]: r["violations"] for r in retention_check(
        chain.classified, chain.activity, chain.cohorts, wrong).collect()}
    assert found["cell_recount"] == 1


def test_returns_comparison(spark, sf001, tables):
    data = tables["segments"]
    returned = data["cancellation_order_count"] > 0
    got = {r["metric"]: r for r in compare.returns_comparison(spark, sf001).collect()}
    for metric in ("frequency", "monetary"):
        expected = rank_sum_test(data[returned][metric], data[~returned][metric])
        assert (got[metric]["mann_whitney_u"], got[metric]["mann_whitney_p"]) == pytest.approx(
            expected, rel=1e-6)
        assert got[metric]["median_with"] == pytest.approx(data[returned][metric].median())
    assert got["recency_days"]["pct_with_returns"] == pytest.approx(100 * returned.mean())


def test_segment_tests(spark, sf001, tables):
    data = tables["segments"]
    difference = {r["metric"]: r["statistic"]
                  for r in compare.segment_difference_test(spark, sf001).collect()}
    variance = {r["metric"]: r["statistic"]
                for r in compare.segment_variance_test(spark, sf001).collect()}
    overlaps = {(r["metric"], r["segment_a"], r["segment_b"]): r["z"]
                for r in compare.segment_overlaps(spark, sf001).collect()}
    n, names = len(data), sorted(data["segment"].unique())
    pairs = len(names) * (len(names) - 1) / 2
    for metric in ("recency_days", "frequency", "monetary", "active_months"):
        ranks = data[metric].astype(float).rank()
        ties = (data[metric].value_counts() ** 3 - data[metric].value_counts()).sum()
        groups = ranks.groupby(data["segment"])
        h = 12 / (n * (n + 1)) * (groups.sum() ** 2 / groups.size()).sum() - 3 * (n + 1)
        assert difference[metric] == pytest.approx(h / (1 - ties / (n ** 3 - n)))
        values = data[metric].astype(float)
        spread = (values - values.groupby(data["segment"]).transform("median")).abs()
        own = spread.groupby(data["segment"])
        between = (own.size() * (own.mean() - spread.mean()) ** 2).sum()
        within = ((spread - own.transform("mean")) ** 2).sum()
        assert variance[metric] == pytest.approx(
            (n - len(names)) / (len(names) - 1) * between / within)
        for a, b in itertools.combinations(names, 2):
            scale = (n * (n + 1) / 12 - ties / (12 * (n - 1))) * (1 / groups.size()[a] + 1 / groups.size()[b])
            z = abs(groups.mean()[a] - groups.mean()[b]) / math.sqrt(scale)
            if min(1, math.erfc(z / math.sqrt(2)) * pairs) >= 0.05:
                assert overlaps.pop((metric, a, b)) == pytest.approx(z)
    assert overlaps == {}


def test_constant_metric_and_country_tests(spark):
    # Made-up customers of three countries; one metric is the same for all.
    rng = np.random.default_rng(3)
    rows = [(i, c, float(rng.integers(0, 12)), 5.0) for i, c in enumerate("AAAAAAAABBBBBBCCCCCCCCCC")]
    groups = spark.createDataFrame(rows, "customer_id int, country string, recency_days double, "
                                         "monetary double")
    from tillroll.operators.value import country_overlaps, country_tests
    values = {c: [r[2] for r in rows if r[1] == c] for c in "ABC"}
    got = {(r["test"], r["metric"], r["group_b"]): r
           for r in country_tests(groups, min_customers=5).collect()}
    assert len(got) == 6
    for other in "AB":
        row = got["mann_whitney", "recency_days", other]
        assert row["group_a"] == "C"
        assert (row["statistic"], row["p_value"]) == pytest.approx(
            rank_sum_test(values["C"], values[other]))
    pairs = country_overlaps(groups, min_customers=5).collect()
    assert len(pairs) == 6
    assert all((r["z"] is None) == (r["metric"] == "monetary") for r in pairs)
    assert all((r["overlap"] is None) == (r["z"] is None) for r in pairs)


def test_snapshot_sensitivity(spark, sf001):
    rows = compare.snapshot_sensitivity(spark, sf001).collect()
    assert {(r["label"], r["shift_days"]) for r in rows} == {
        ("no_offset", -1), ("plus_7d", 6), ("plus_30d", 29)}
    # Moving every recency by the same number of days changes neither ranks nor quintiles.
    assert all((r["pct_same_quintile"], r["spearman_rho"]) == pytest.approx((100, 1)) for r in rows)


def test_approximate_profiles(spark, sf001, tables):
    exact = profiling.profile_overview(spark, sf001).first().asDict()
    near = profiling.approx_profile_overview(spark, sf001).first().asDict()
    assert near["row_count"] == exact["row_count"]
    assert near["approx_distinct_customers"] == pytest.approx(len(
        spark.read.parquet(f"{sf001}/invoice_lines.parquet").select("customer_id")
        .where("customer_id is not null").distinct().collect()), rel=0.05)
    n = len(tables["segments"])
    for row in profiling.approx_rfm_edges(spark, sf001).collect():
        values = tables["segments"][row["metric"]].astype(float)
        assert (values <= row["edge"] + 1e-9).sum() >= (row["p"] - 0.001) * n - 1
        assert (values >= row["edge"] - 1e-9).sum() >= (1 - row["p"] - 0.001) * n - 1


def test_gap_and_quarantine(spark, sf001):
    stored = rfm.classify_transactions(spark, sf001).where("transaction_type = 'unclassified'")
    gap = rfm.reconciliation_gap(spark, sf001).first()[0]
    assert gap == stored.selectExpr("sum(line_value)").first()[0]
    kept = spark.read.parquet(stage_path(spark, sf001, "reconciliation_gap")).first()[0]
    assert kept == gap
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet").count()
    bad = ingest.ingest_quarantine(spark, sf001).count()
    assert bad + ingest.ingest_workbook_extract(spark, sf001).count() == rows


def test_headline_audit_reports_a_changed_figure(spark, sf001):
    from pyspark.sql import functions as F
    first = audit.headline_audit(spark, sf001)
    assert all(r["ok"] for r in first.collect())
    expected = first.select("figure", F.when(F.col("figure") == "champions_count", 1.0)
                            .otherwise(F.col("expected")).alias("value"), F.lit(False).alias("is_money"))
    drifted = audit.headline_audit(spark, sf001, expected)
    assert [r["figure"] for r in drifted.collect() if not r["ok"]] == ["champions_count"]


def test_stale_and_damaged_documents_are_reported(spark, sf0001):
    report.export_dashboard_document(spark, sf0001)
    assert all(r["ok"] for r in audit.reconcile_full_chain(spark, sf0001).collect())
    path = stage_path(spark, sf0001, "dashboard_document")
    text = spark.read.text(path).first()[0]
    stale = text.replace('"total_customers":', '"total_customers":9')
    for content, check in ((stale, {"customer_count"}), ("{broken", {
            "customer_count", "total_revenue", "segment_customer_sum"})):
        # A document made up for the test: one with a wrong figure, one that isn't JSON.
        spark.createDataFrame([(content,)], "value string").write.mode("overwrite").text(path)
        assert {r["check"] for r in report.reconcile_export(spark, sf0001).collect()
                if not r["ok"]} == check
        last = audit.reconcile_full_chain(spark, sf0001).collect()[-1]
        assert (last["link"], last["ok"]) == ("tables_to_dashboard", False)
        assert spark.read.text(path).first()[0] == content


def test_data_quality_report(spark, sf001):
    document = report.data_quality_report(spark, sf001).first()
    codes = profiling.profile_code_format(spark, sf001).count()
    assert document["code_format"]["codes"] == codes
    assert spark.read.parquet(document["code_format"]["stored_at"]).count() == codes
    assert document["overview"]["row_count"] == profiling.profile_overview(spark, sf001).first()["row_count"]


def test_lines_are_read_once_or_twice_per_job(spark, sf001, monkeypatch):
    from tillroll.sources import tables as sources
    from tillroll.sources.stages import materialize
    from tillroll.plans import stages
    counter = spark.sparkContext.accumulator(0)
    read = sources.read_invoice_lines

    def counted(session, folder):
        from pyspark.sql import functions as F

        @F.udf("boolean")
        def seen(_):
            counter.add(1)
            return True
        return read(session, folder).where(seen.asNondeterministic()(F.lit(1)))

    monkeypatch.setattr(stages, "read_invoice_lines", counted)
    rows = spark.read.parquet(f"{sf001}/invoice_lines.parquet").count()
    for job, most in ((rfm.segment_overview_from_lines, 1), (cohorts.retention_matrix, 1),
                      (compare.segment_variants, 1), (compare.naive_comparison, 2),
                      (value.campaign_economics, 3)):
        counter.value = 0
        materialize(job(spark, sf001))
        assert counter.value <= most * rows, job.__name__


def test_build_jobs_store_what_they_return(spark, sf001, tables):
    assert build.build_rfm_segments(spark, sf001).count() == len(tables["segments"])
    assert build.build_cohort_retention(spark, sf001).count() == len(tables["matrix"])


def test_stored_parameters_are_used_without_refitting(spark, sf0001, monkeypatch):
    from pyspark.sql import functions as F

    from tillroll.sources import write_stage
    from tillroll.plans.stages import Chain, materialize
    chain = Chain(spark, sf0001)
    rows = [(name, float(v), True) for name, v in vars(clv.PUBLISHED_CLV).items()]
    table = spark.createDataFrame(rows, "param string, estimate double, converged boolean")
    path = stage_path(spark, sf0001, "clv_parameters")
    write_stage(table, path)
    monkeypatch.setattr(clv, "fitted_params", None)
    assert clv.stored_params(chain) == clv.PUBLISHED_CLV
    write_stage(materialize(table.withColumn("converged", F.lit(False))), path)
    with pytest.raises(RuntimeError, match="did not converge"):
        clv.stored_params(chain)


def test_refresh_follows_shifted_dates(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F
    rows = spark.read.parquet(f"{sf0001}/sheet_rows.parquet")
    later = F.date_format(F.col("invoice_date").try_cast("timestamp") + F.expr("interval 40 days"),
                          "yyyy-MM-dd HH:mm:ss")
    rows.withColumn("invoice_date", F.coalesce(later, "invoice_date")).write.parquet(
        f"{scratch_dir}/sheet_rows.parquet")
    columns = ["customer_id", "recency_days", "frequency", "monetary", "segment"]
    before, after = (sorted(ingest.refresh_from_workbook(spark, folder).select(*columns).collect())
                     for folder in (sf0001, scratch_dir))
    assert before == after and before
