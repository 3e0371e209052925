"""Comparisons across cleaning rules, snapshots, cutoffs and scoring variants."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import bins_below
from tillroll.operators.customers import rfm_as_of
from tillroll.operators.ranks import exact_quantiles, value_ranks
from tillroll.operators.segments import interior_probs, score_and_segment, winsorize
from tillroll.operators.stats import spearman
from tillroll.sources.stages import materialize


def naive_rfm(lines: DataFrame, snapshot: DataFrame) -> DataFrame:
    """RFM and segments from identified lines with positive quantity, unclassified.

    This is what careless cleaning gives: returns, postage and fees all count.
    Edges are computed afresh over these rows.
    """
    naive = (lines.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
             .groupBy("customer_id")
             .agg(F.sum((F.col("quantity").cast("decimal(20,0)") * F.col("price"))
                        .cast("decimal(38,3)")).cast("decimal(38,3)").alias("naive_monetary"),
                  F.count_distinct("invoice").alias("naive_frequency"),
                  F.max("invoice_ts").alias("naive_last_purchase_date"))
             .crossJoin(F.broadcast(snapshot))
             .withColumn("naive_recency_days",
                         F.datediff("snapshot_date", F.to_date("naive_last_purchase_date"))
                         .cast("int")))
    scored = score_and_segment(materialize(naive), "naive_recency_days", "naive_frequency", "naive_monetary")
    return scored.select("customer_id", "naive_monetary", "naive_frequency",
                         "naive_last_purchase_date", "naive_recency_days", "r_score", "f_score",
                         "m_score", F.col("segment").alias("naive_segment"))


def naive_comparison(seg: DataFrame, naive: DataFrame) -> DataFrame:
    """Revenue overstatement and segment changes of naive cleaning over the correct population."""
    j = seg.select("customer_id", "monetary", "segment").join(
        naive.select("customer_id", "naive_monetary", "naive_segment"), "customer_id", "left")
    pct = F.when((F.col("monetary") != 0) & F.col("naive_monetary").isNotNull(),
                 (F.col("naive_monetary") - F.col("monetary")).cast("double") * 100.0
                 / F.col("monetary").cast("double"))
    a = j.agg(F.count(F.lit(1)).alias("n_customers_compared"),
              F.coalesce(F.sum("naive_monetary"), F.lit(0)).cast("decimal(38,3)")
              .alias("total_naive_monetary"),
              F.coalesce(F.sum("monetary"), F.lit(0)).cast("decimal(38,3)")
              .alias("total_correct_monetary"),
              F.count_if(~F.col("naive_segment").eqNullSafe(F.col("segment")))
              .alias("n_segment_changed"))
    med = exact_quantiles(j.select(pct.alias("_pct")), "_pct", [0.5], name="_med") \
        .select(F.col("_med")[0].alias("median_pct_diff_per_customer"))
    a = a.join(med, on=F.lit(True), how="left")
    diff = (F.col("total_naive_monetary") - F.col("total_correct_monetary")).cast("decimal(38,3)")
    return a.select(
        "n_customers_compared", "total_naive_monetary", "total_correct_monetary",
        diff.alias("total_revenue_diff"),
        F.try_divide(diff.cast("double") * 100.0, F.col("total_correct_monetary").cast("double"))
        .alias("total_revenue_diff_pct"),
        F.col("median_pct_diff_per_customer").cast("double").alias("median_pct_diff_per_customer"),
        "n_segment_changed",
        F.try_divide(F.col("n_segment_changed") * 100.0,
                     F.col("n_customers_compared").cast("double")).alias("pct_segment_changed"))


def competition_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """1 + number of rows with a strictly larger value (ties share the best rank)."""
    base = df.select(F.col(value).cast("double").alias("_v"))
    ranks = value_ranks(base, "_v")
    total = ranks.agg(F.sum("t").alias("_n"))
    return (ranks.crossJoin(total)
            .select("_v", (F.col("_n") - F.col("below") - F.col("t") + 1).alias(name)))


def value_rank_shift(seg: DataFrame, naive: DataFrame) -> DataFrame:
    """Each correctly segmented customer's value rank under both treatments."""
    j = seg.select("customer_id", "monetary").join(
        naive.select("customer_id", "naive_monetary"), "customer_id", "left")
    rc = competition_rank(j, "monetary", "rank_correct")
    rn = competition_rank(j.where(F.col("naive_monetary").isNotNull()), "naive_monetary",
                          "rank_naive")
    out = (j.withColumn("_m", F.col("monetary").cast("double"))
           .withColumn("_nm", F.col("naive_monetary").cast("double"))
           .join(rc.withColumnRenamed("_v", "_m"), "_m", "left")
           .join(rn.withColumnRenamed("_v", "_nm"), "_nm", "left"))
    return out.select("customer_id", "monetary", "naive_monetary",
                      F.col("rank_correct").cast("long").alias("rank_correct"),
                      F.col("rank_naive").cast("long").alias("rank_naive"),
                      (F.col("rank_naive") - F.col("rank_correct")).cast("long").alias("rank_shift"))


def segments_as_of(txn: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """Segments rebuilt from the lines known at each cutoff, with edges per cutoff.

    The snapshot of a cutoff is its date plus one day.
    """
    rfm = rfm_as_of(txn, cutoffs)
    return score_and_segment(materialize(rfm), by=["cutoff_date"]).select(
        "cutoff_date", "customer_id", "recency_days", "frequency", "monetary", "r_score",
        "f_score", "m_score", "segment")


def segment_migration(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Customers present at both dates with both segments and values."""
    return (earlier.select("customer_id", "recency_days", "frequency",
                           F.col("monetary").alias("monetary_t1"),
                           F.col("segment").alias("segment_t1"))
            .join(current.select("customer_id", F.col("monetary").alias("monetary_t2"),
                                 F.col("segment").alias("segment_t2")), "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary_t1", "monetary_t2",
                    "segment_t1", "segment_t2"))


def _pair_grid(spark) -> DataFrame:
    return spark.createDataFrame([(a, b) for a in config.SEGMENTS for b in config.SEGMENTS],
                                 "segment_t1 string, segment_t2 string")


def transition_matrix(migration: DataFrame) -> DataFrame:
    """Customers per (earlier, current) segment pair, zeros filled, with shares."""
    spark = migration.sparkSession
    pairs = migration.groupBy("segment_t1", "segment_t2").agg(F.count(F.lit(1)).alias("_n"))
    from_n = migration.groupBy("segment_t1").agg(F.count(F.lit(1)).alias("_from"))
    stay = migration.agg(F.try_divide(F.count_if(F.col("segment_t1") == F.col("segment_t2"))
                                      * 100.0, F.count(F.lit(1)).cast("double"))
                         .alias("pct_staying"))
    return (_pair_grid(spark).join(pairs, ["segment_t1", "segment_t2"], "left")
            .join(from_n, "segment_t1", "left").crossJoin(stay)
            .select("segment_t1", "segment_t2",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("customers"),
                    F.when(F.col("_from") > 0, F.coalesce("_n", F.lit(0)) * 100.0 / F.col("_from"))
                    .alias("pct_of_from"),
                    "pct_staying"))


def transition_revenue(migration: DataFrame) -> DataFrame:
    """Current monetary value per (earlier, current) segment pair, zeros filled."""
    spark = migration.sparkSession
    sums = migration.groupBy("segment_t1", "segment_t2").agg(F.sum("monetary_t2").alias("_r"))
    return (_pair_grid(spark).join(sums, ["segment_t1", "segment_t2"], "left")
            .select("segment_t1", "segment_t2",
                    F.coalesce("_r", F.lit(0)).cast("decimal(38,3)").alias("revenue_t2")))


VARIANTS = ("quartiles_instead_of_quintiles", "gross_revenue_instead_of_net", "snapshot_plus_7d",
            "snapshot_plus_30d", "monetary_winsorized_99pct")


def segment_variants(seg: DataFrame, customers: DataFrame) -> DataFrame:
    """Re-segment every customer under five variants with the segment rules fixed."""
    base = seg.select("customer_id", "recency_days", "frequency", "monetary",
                      F.col("segment").alias("baseline_segment"))
    gross = customers.select("customer_id", "gross_revenue")
    capped = winsorize(base, "monetary", 0.99, out_name="_capped").select("customer_id", "_capped")
    wide = base.join(gross, "customer_id", "left").join(capped, "customer_id", "left")
    five = wide.select("customer_id", "baseline_segment", "frequency", F.explode(F.array(
        F.struct(F.lit(VARIANTS[1]).alias("variant"), F.col("recency_days").alias("r"),
                 F.col("gross_revenue").cast("double").alias("m")),
        F.struct(F.lit(VARIANTS[2]).alias("variant"), (F.col("recency_days") + 7).alias("r"),
                 F.col("monetary").cast("double").alias("m")),
        F.struct(F.lit(VARIANTS[3]).alias("variant"), (F.col("recency_days") + 30).alias("r"),
                 F.col("monetary").cast("double").alias("m")),
        F.struct(F.lit(VARIANTS[4]).alias("variant"), F.col("recency_days").alias("r"),
                 F.col("_capped").alias("m")))).alias("_v")
    ).select("customer_id", "baseline_segment", "frequency", "_v.variant", "_v.r", "_v.m")
    quart = wide.select("customer_id", "baseline_segment", "frequency",
                        F.lit(VARIANTS[0]).alias("variant"), F.col("recency_days").alias("r"),
                        F.col("monetary").cast("double").alias("m"))
    scored = score_and_segment(five, "r", "frequency", "m", bins=5, by=["variant"]).unionByName(
        score_and_segment(quart, "r", "frequency", "m", bins=4, by=["variant"]))
    return scored.select("customer_id", "variant", "r_score", "f_score", "m_score", "segment",
                         "baseline_segment",
                         (~F.col("segment").eqNullSafe(F.col("baseline_segment"))).alias("changed"))


def segment_stability(variants: DataFrame) -> DataFrame:
    """Customers changing segment per variant, overall ('ALL') and per baseline segment."""
    def agg(df):
        return df.agg(F.count(F.lit(1)).alias("customers"),
                      F.count_if(F.col("changed")).alias("changed_customers"))

    overall = agg(variants.groupBy("variant")).withColumn("baseline_segment", F.lit("ALL"))
    per = agg(variants.groupBy("variant", "baseline_segment"))
    return (overall.unionByName(per)
            .select("variant", "baseline_segment", "customers", "changed_customers",
                    (F.col("changed_customers") * 100.0 / F.col("customers")).alias("pct_changed")))


SENSITIVITY_SHIFTS = (("no_offset", -1), ("plus_7d", 6), ("plus_30d", 29))


def snapshot_sensitivity(rfm: DataFrame, shifts=SENSITIVITY_SHIFTS) -> DataFrame:
    """How recency quintiles and ranks move when the snapshot date shifts."""
    spark = rfm.sparkSession
    shift_df = spark.createDataFrame(list(shifts), "label string, shift_days int")
    long = (rfm.select("customer_id", F.col("recency_days").cast("double").alias("_base"))
            .crossJoin(F.broadcast(shift_df))
            .withColumn("_shifted", F.col("_base") + F.col("shift_days")))
    base_edges = exact_quantiles(rfm, "recency_days", interior_probs(5), name="_be")
    shifted_edges = exact_quantiles(long, "_shifted", interior_probs(5), ["label"], name="_se")
    scored = (long.crossJoin(F.broadcast(base_edges.select("_be")))
              .join(F.broadcast(shifted_edges.select("label", "_se")), "label")
              .withColumn("_qb", bins_below(F.col("_base"), F.array_distinct("_be")))
              .withColumn("_qs", bins_below(F.col("_shifted"), F.array_distinct("_se"))))
    same = scored.groupBy("label", "shift_days").agg(
        (F.count_if(F.col("_qb") == F.col("_qs")) * 100.0 / F.count(F.lit(1)))
        .alias("pct_same_quintile"))
    rho = spearman(long, "_base", "_shifted", by=["label"]).select(
        "label", F.col("rho").alias("spearman_rho"))
    return (same.join(rho, "label", "left")
            .select("label", F.col("shift_days").cast("int").alias("shift_days"),
                    "pct_same_quintile", "spearman_rho"))
