"""Rank-based statistical tests as table operators.

Each test works on a table of any size with optional ``by`` keys, so several
metrics or samples are tested in one job. Rows are first counted per distinct
(group, value); ranks come from :mod:`tillroll.operators.ranks`; only small
per-group sums reach the final projection, where p-values are computed.
Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_mann_whitney_p, exact_wilcoxon_p
from tillroll.functions.special import (
    chi2_upper_p, f_upper_p, normal_two_sided_p, normal_upper_p, spearman_p,
)
from tillroll.operators.ranks import (
    mid_rank, quantiles_from_counts, ranks_from_counts, tie_term, value_counts, value_ranks,
    with_mid_ranks,
)
from tillroll.sources.stages import materialize


def _keys(by: Sequence[str]) -> list[str]:
    return list(by)


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """n, rho (Pearson correlation of mid-ranks) and the two-sided t p-value per group.

    rho and p are null when n < 3 or either side is constant.
    """
    by = _keys(by)
    base = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")))
    pairs = materialize(base.groupBy(*by, "_x", "_y").agg(F.count(F.lit(1)).alias("_c")))
    counts = lambda value: pairs.groupBy(*by, value).agg(F.sum("_c").alias("t"))
    joined = with_mid_ranks(pairs, counts("_x"), "_x", "_rx", by)
    joined = with_mid_ranks(joined, counts("_y"), "_y", "_ry", by)
    c = F.col("_c").cast("double")
    sums = joined.groupBy(*by).agg(
        F.sum(c).alias("_n"), F.sum(c * F.col("_rx")).alias("_sx"),
        F.sum(c * F.col("_ry")).alias("_sy"), F.sum(c * F.col("_rx") * F.col("_rx")).alias("_sxx"),
        F.sum(c * F.col("_ry") * F.col("_ry")).alias("_syy"),
        F.sum(c * F.col("_rx") * F.col("_ry")).alias("_sxy"))
    n = F.col("_n")
    cov = F.col("_sxy") - F.col("_sx") * F.col("_sy") / n
    vx = F.col("_sxx") - F.col("_sx") * F.col("_sx") / n
    vy = F.col("_syy") - F.col("_sy") * F.col("_sy") / n
    rho = F.when((n >= 3) & (vx > 1e-9 * n) & (vy > 1e-9 * n),
                 F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    return (sums.select(*by, n.cast("long").alias("n"), rho.alias("rho"))
            .withColumn("p_value", spearman_p(F.col("rho"), F.col("n"))))


def group_rank_sums(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., group): size n_i and mid-rank sum R_i in the pooled ranking of each ``by``
    sample, with the sample's size N and tie term tau."""
    by = _keys(by)
    base = (df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
            .select(*by, F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")))
    counts = base.groupBy(*by, "_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranks = ranks_from_counts(counts.groupBy(*by, "_v").agg(F.sum("_c").alias("t")), "_v", by)
    sums = (counts.join(ranks.select(*by, "_v", mid_rank().alias("_mr")), [*by, "_v"])
            .groupBy(*by, "_g")
            .agg(F.sum("_c").alias("n_i"), F.sum(F.col("_c") * F.col("_mr")).alias("r_i")))
    ties = ranks.groupBy(*by).agg(F.sum("t").alias("n_total"), tie_term().alias("tau"))
    joined = sums.join(ties, by) if by else sums.crossJoin(ties)
    return joined.withColumnRenamed("_g", group)


def kruskal_wallis(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """H with mid-ranks and tie correction, and its chi-square p-value with k - 1 degrees."""
    by = _keys(by)
    sums = group_rank_sums(df, value, group, by)
    agg = sums.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"), F.first("n_total").alias("_N"), F.first("tau").alias("_tau"),
        F.sum(F.col("r_i") * F.col("r_i") / F.col("n_i")).alias("_s"))
    big_n = F.col("_N").cast("double")
    h_raw = 12.0 / (big_n * (big_n + 1.0)) * F.col("_s") - 3.0 * (big_n + 1.0)
    denom = 1.0 - F.col("_tau") / (big_n * big_n * big_n - big_n)
    h = F.when((F.col("k") >= 2) & (denom > 0), h_raw / denom)
    return (agg.select(*by, F.col("k").cast("long").alias("k"), h.alias("statistic"))
            .withColumn("p_value", chi2_upper_p(F.col("statistic"), F.col("k") - 1)))


def mann_whitney(df: DataFrame, value: str, group: str, first, by: Sequence[str] = ()) -> DataFrame:
    """U of the ``first`` group against the rest of each sample, with its two-sided p.

    The p-value is exact when a group has at most 8 values and there are no
    ties; otherwise normal with continuity correction 0.5 and tie-corrected
    variance.
    """
    by = _keys(by)
    flagged = df.withColumn("_is_first", F.col(group) == F.lit(first))
    sums = group_rank_sums(flagged, value, "_is_first", by)
    agg = sums.groupBy(*by).agg(
        F.sum(F.when(F.col("_is_first"), F.col("n_i"))).alias("n1"),
        F.sum(F.when(~F.col("_is_first"), F.col("n_i"))).alias("n2"),
        F.sum(F.when(F.col("_is_first"), F.col("r_i"))).alias("_r1"),
        F.first("n_total").alias("_N"), F.first("tau").alias("_tau"))
    return _mann_whitney_finish(agg, by)


def mann_whitney_one_to_each(df: DataFrame, value: str, group: str, first,
                             by: Sequence[str] = ()) -> DataFrame:
    """U of the ``first`` group against each other group in turn, per sample.

    No row is repeated: U and the ties of a pair follow from how many rows of
    ``first`` lie below and at each value of the other group. Columns as in
    ``mann_whitney``, with ``group`` naming the other group.
    """
    by = _keys(by)
    counts = (df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
              .groupBy(*by, F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    is_first = F.col("_g") == F.lit(first)
    own = F.coalesce(F.sum(F.when(is_first, F.col("_c"))), F.lit(0))
    ranks = ranks_from_counts(counts.groupBy(*by, "_v").agg(own.alias("t")), "_v", by)
    cubes = lambda t: t.cast("double") * t * t - t
    sizes = ranks.groupBy(*by).agg(F.sum("t").alias("n1"), F.sum(cubes(F.col("t"))).alias("_own"))
    both = F.col("t") + F.col("_c")
    others = (counts.where(~is_first).join(ranks, [*by, "_v"]).groupBy(*by, "_g")
              .agg(F.sum("_c").alias("n2"),
                   F.sum(F.col("_c") * (F.col("below") + F.col("t") / 2.0)).alias("_u2"),
                   F.sum(cubes(both) - cubes(F.col("t"))).alias("_more")))
    joined = others.join(sizes, by) if by else others.crossJoin(sizes)
    n1 = F.col("n1").cast("double")
    agg = joined.select(
        *by, F.col("_g").alias(group), "n1", "n2",
        (n1 * F.col("n2") - F.col("_u2") + n1 * (n1 + 1.0) / 2.0).alias("_r1"),
        (F.col("_own") + F.col("_more")).alias("_tau"))
    return _mann_whitney_finish(agg, [*by, group])


def _mann_whitney_finish(agg: DataFrame, by: list[str]) -> DataFrame:
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("double")
    n2 = F.coalesce(F.col("n2"), F.lit(0)).cast("double")
    big_n = n1 + n2
    u1 = F.col("_r1") - n1 * (n1 + 1.0) / 2.0
    valid = (n1 > 0) & (n2 > 0)
    u_big = F.greatest(u1, n1 * n2 - u1)
    sigma = F.sqrt(n1 * n2 / 12.0 * ((big_n + 1.0) - F.col("_tau") / (big_n * (big_n - 1.0))))
    z = (u_big - n1 * n2 / 2.0 - 0.5) / sigma
    normal_p = F.least(F.lit(1.0), 2.0 * normal_upper_p(z))
    exact = valid & (F.least(n1, n2) <= 8) & (F.col("_tau") == 0)
    out = agg.select(*by, n1.cast("long").alias("n1"), n2.cast("long").alias("n2"),
                     F.when(valid, u1).alias("u_statistic"),
                     F.when(valid & (sigma > 0), normal_p).alias("_p_normal"),
                     exact.alias("_exact"))
    out = out.withColumn("_p_exact", exact_mann_whitney_p(
        F.col("n1"), F.col("n2"), F.col("u_statistic"), F.col("_exact")))
    return (out.withColumn("p_value", F.when(F.col("_exact"), F.col("_p_exact"))
                           .otherwise(F.col("_p_normal")))
            .drop("_p_exact", "_p_normal", "_exact"))


def dunn_pairs(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Dunn's z and Bonferroni-adjusted p for every unordered pair of groups per sample."""
    by = _keys(by)
    sums = group_rank_sums(df, value, group, by)
    k = sums.groupBy(*by).agg(F.count(F.lit(1)).alias("_k"))
    sums = sums.join(k, by) if by else sums.crossJoin(k)
    a = sums.select(*by, F.col(group).alias("group_a"), F.col("n_i").alias("_na"),
                    F.col("r_i").alias("_ra"), "n_total", "tau", "_k")
    b = sums.select(*by, F.col(group).alias("group_b"), F.col("n_i").alias("_nb"),
                    F.col("r_i").alias("_rb"))
    # Pairs of groups within each sample: a small table of k x k rows.
    pairs = a.join(b, by) if by else a.crossJoin(b)
    pairs = pairs.where(F.col("group_a") < F.col("group_b"))
    big_n = F.col("n_total").cast("double")
    var = (big_n * (big_n + 1.0) / 12.0 - F.col("tau") / (12.0 * (big_n - 1.0))) * \
        (1.0 / F.col("_na") + 1.0 / F.col("_nb"))
    # A sample whose values are all equal has no variance, and so no z.
    z = F.when(var > 1e-9 * big_n, F.abs(F.col("_ra") / F.col("_na") - F.col("_rb") / F.col("_nb"))
               / F.sqrt(var))
    m = F.col("_k") * (F.col("_k") - 1) / 2.0
    return pairs.select(*by, "group_a", "group_b", z.alias("z"),
                        F.when(z.isNotNull(), F.least(F.lit(1.0), normal_two_sided_p(z) * m))
                        .alias("p_adjusted"))


def levene(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) W and its F p-value per sample."""
    by = _keys(by)
    base = (df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
            .select(*by, F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")))
    keys = [*by, "_g"]
    med = quantiles_from_counts(value_counts(base, "_v", keys), "_v", [0.5], keys, name="_med") \
        .select(*keys, F.col("_med")[0].alias("_median"))
    # One median per (sample, group): a table bounded by the number of groups.
    dev = base.join(F.broadcast(med), keys).withColumn("_z", F.abs(F.col("_v") - F.col("_median")))
    per_group = dev.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ni"), F.avg("_z").alias("_zi"))
    within = (dev.join(F.broadcast(per_group), keys)
              .groupBy(*by).agg(F.sum((F.col("_z") - F.col("_zi")) ** 2).alias("_ssw")))
    overall = per_group.groupBy(*by).agg(
        F.sum("_ni").alias("_N"), F.count(F.lit(1)).alias("_k"),
        (F.sum(F.col("_ni") * F.col("_zi")) / F.sum("_ni")).alias("_zbar"))
    between = (per_group.join(overall, by) if by else per_group.crossJoin(overall)) \
        .groupBy(*by, "_N", "_k", "_zbar") \
        .agg(F.sum(F.col("_ni") * (F.col("_zi") - F.col("_zbar")) ** 2).alias("_ssb"))
    joined = between.join(within, by) if by else between.crossJoin(within)
    n, k = F.col("_N").cast("double"), F.col("_k").cast("double")
    w = F.when((F.col("_k") >= 2) & (F.col("_ssw") > 0) & (n > k),
               (n - k) / (k - 1.0) * F.col("_ssb") / F.col("_ssw"))
    return (joined.select(*by, w.alias("statistic"), F.col("_k").alias("k"), F.col("_N").alias("n"))
            .withColumn("p_value", f_upper_p(F.col("statistic"), F.col("k") - 1,
                                             F.col("n") - F.col("k"))))


def wilcoxon(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Paired signed-rank test of x against y; zero differences are dropped.

    statistic is the smaller rank sum; p is exact for at most 50 pairs without
    tied |d|, else normal with tie-corrected variance and no continuity
    correction.
    """
    by = _keys(by)
    d = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
         .select(*by, (F.col(x).cast("double") - F.col(y).cast("double")).alias("_d"))
         .where(F.col("_d") != 0)
         .withColumn("_a", F.abs("_d")))
    ranks = value_ranks(d, "_a", by).select(*by, "_a", "t", mid_rank().alias("_mr"))
    signed = d.join(ranks, [*by, "_a"])
    agg = signed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_mr"))), F.lit(0.0)).alias("_rp"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, F.col("_mr"))), F.lit(0.0)).alias("_rm"))
    tau = ranks.groupBy(*by).agg(tie_term().alias("_tau"))
    agg = agg.join(tau, by) if by else agg.crossJoin(tau)
    n = F.col("_n").cast("double")
    stat = F.least("_rp", "_rm")
    var = n * (n + 1.0) * (2.0 * n + 1.0) / 24.0 - F.col("_tau") / 48.0
    z = (stat - n * (n + 1.0) / 4.0) / F.sqrt(var)
    exact = (F.col("_n") <= 50) & (F.col("_tau") == 0)
    out = agg.select(*by, F.col("_n").alias("n_nonzero"), stat.alias("statistic"),
                     F.when(var > 0, normal_two_sided_p(z)).alias("_p_normal"),
                     exact.alias("_exact"))
    out = out.withColumn("_p_exact", exact_wilcoxon_p(F.col("n_nonzero"), F.col("statistic"),
                                                      F.col("_exact")))
    return (out.withColumn("p_value", F.when(F.col("_exact"), F.col("_p_exact"))
                           .otherwise(F.col("_p_normal")))
            .drop("_p_exact", "_p_normal", "_exact"))
