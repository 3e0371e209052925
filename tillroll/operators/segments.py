"""Quantile scores, segments and segment summaries.

Scores use tie-preserving quantile bins: edges are exact interpolated
quantiles and ``bin = 1 + edges strictly below the value``, so equal values
always share a bin (a rank-based split such as ``ntile`` would not). Edges are
computed once per population as a small table and joined back as a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import bins_below, frequency_score, segment_label
from tillroll.operators.ranks import exact_quantiles, quantiles_from_counts, value_counts


def interior_probs(bins: int) -> list[float]:
    return [i / bins for i in range(1, bins)]


def score_edges(df: DataFrame, cols: Sequence[str], bins: int = 5,
                by: Sequence[str] = ()) -> DataFrame:
    """Interior quantile edges of each column per group: (by..., <col>_edges...).

    All columns are ranked in one pass over a long (group, metric, value) table.
    """
    by = list(by)
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_metric"), F.col(c).cast("double").alias("_x")) for c in cols
    ])).alias("_m")).select(*by, "_m._metric", "_m._x")
    keys = [*by, "_metric"]
    q = quantiles_from_counts(value_counts(long, "_x", keys), "_x", interior_probs(bins), keys,
                              name="_edges")
    return q.groupBy(*by).agg(*[
        F.max(F.when(F.col("_metric") == c, F.col("_edges"))).alias(f"{c}_edges") for c in cols])


def score_and_segment(df: DataFrame, recency: str = "recency_days", frequency: str = "frequency",
                      monetary: str = "monetary", bins: int = 5, by: Sequence[str] = (),
                      edges: DataFrame | None = None) -> DataFrame:
    """Add r, f, m scores, their sum, the score code and the segment label.

    Recency is scored in reverse (recent is high). Edges are computed over the
    rows of each ``by`` group unless given.
    """
    by = list(by)
    if edges is None:
        edges = score_edges(df, [recency, monetary], bins, by)
    joined = df.join(F.broadcast(edges), on=by) if by else df.crossJoin(F.broadcast(edges))
    r = (F.lit(bins + 1) - bins_below(F.col(recency).cast("double"),
                                      F.col(f"{recency}_edges"))).cast("int")
    m = bins_below(F.col(monetary).cast("double"), F.col(f"{monetary}_edges"))
    scored = (joined.withColumn("r_score", r)
              .withColumn("f_score", frequency_score(frequency))
              .withColumn("m_score", m)
              .drop(f"{recency}_edges", f"{monetary}_edges"))
    return (scored
            .withColumn("rfm_score_sum", (F.col("r_score") + F.col("f_score") + F.col("m_score"))
                        .cast("int"))
            .withColumn("rfm_score_code", F.concat(F.col("r_score").cast("string"),
                                                   F.col("f_score").cast("string"),
                                                   F.col("m_score").cast("string")))
            .withColumn("segment", segment_label()))


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Scores and segments of the RFM table with quintile edges over all its rows."""
    return score_and_segment(rfm).select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        "rfm_score_sum", "rfm_score_code", "segment")


def segment_labels(spark) -> DataFrame:
    """The eight segment labels with their reporting order (1-based)."""
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(config.SEGMENTS)],
                                 "segment_order int, segment string")


def segment_overview(seg: DataFrame, revenue_name: str = "revenue", with_extras: bool = True) -> DataFrame:
    """Customers and net value per segment in the fixed order, empty segments as zeros."""
    spark = seg.sparkSession
    per = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                    F.sum("monetary").alias("_rev"))
    totals = seg.agg(F.count(F.lit(1)).alias("_n"), F.sum("monetary").alias("_total"))
    out = (F.broadcast(segment_labels(spark)).join(per, "segment", "left").crossJoin(totals)
           .select("segment_order", "segment",
                   F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                   F.coalesce("_rev", F.lit(0)).cast("decimal(38,3)").alias(revenue_name),
                   "_n", "_total"))
    out = out.withColumns({
        "customer_pct": F.try_divide(F.col("customers") * 100.0, F.col("_n").cast("double")),
        "revenue_pct": F.try_divide(F.col(revenue_name).cast("double") * 100.0,
                                    F.col("_total").cast("double")),
    })
    cols = ["segment_order", "segment", "customers", revenue_name, "customer_pct", "revenue_pct"]
    if with_extras:
        out = out.withColumn("avg_monetary", F.when(
            F.col("customers") > 0, F.col(revenue_name).cast("double") / F.col("customers")))
        top = out.agg(F.max("revenue_pct").alias("top_segment_revenue_pct"))
        out = out.crossJoin(top)
        cols += ["avg_monetary", "top_segment_revenue_pct"]
    return out.select(*cols)


def describe_metrics(df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per metric (and group)."""
    by = list(by)
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics
    ])).alias("_m")).select(*by, "_m.metric", "_m.x")
    keys = [*by, "metric"]
    moments = long.groupBy(*keys).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    quart = quantiles_from_counts(value_counts(long, "x", keys), "x", [0.25, 0.5, 0.75], keys,
                                  name="_q").drop("n")
    return (moments.join(quart, on=keys, how="left")
            .select(*keys, "n", "mean",
                    F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


def winsorize(df: DataFrame, col: str, upper: float = 0.99, cap_name: str = "cap",
              out_name: str | None = None) -> DataFrame:
    """Cap ``col`` at its exact ``upper`` quantile over non-null values; nulls stay null."""
    cap = exact_quantiles(df, col, [upper], name="_c").select(F.col("_c")[0].alias(cap_name))
    capped = F.when(F.col(col).isNull(), F.lit(None).cast("double")) \
              .when(F.col(col).cast("double") > F.col(cap_name), F.col(cap_name)) \
              .otherwise(F.col(col).cast("double"))
    return df.crossJoin(F.broadcast(cap)).withColumn(out_name or f"{col}_capped", capped)


def quantile_bin_diagnostics(rfm: DataFrame, metrics: Sequence[str] = ("recency_days", "frequency",
                                                                         "monetary"),
                             bin_counts: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Distinct values, all edges and effective bins per metric and bin count."""
    long = rfm.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x")) for m in metrics
    ])).alias("_m")).select("_m.metric", "_m.x")
    counts = value_counts(long, "x", ["metric"])
    distinct = counts.groupBy("metric").agg(F.count(F.lit(1)).alias("distinct_values"))
    frames = []
    for b in bin_counts:
        q = quantiles_from_counts(counts, "x", [i / b for i in range(b + 1)], ["metric"],
                                  name="edges")
        frames.append(q.select("metric", F.lit(b).alias("bins"), "edges"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return (out.join(distinct, "metric")
            .select("metric", F.col("bins").cast("int").alias("bins"),
                    F.col("distinct_values").cast("long").alias("distinct_values"), "edges",
                    F.size(F.array_distinct("edges")).alias("distinct_edges"),
                    (F.size(F.array_distinct("edges")) - 1).alias("effective_bins")))
