"""Distributed ranks and exact quantiles.

Every rank-based statistic and every quantile in the library comes from one
table: for each distinct value of a column (within optional groups) the number
of rows holding it (``t``) and the number of rows strictly below it
(``below``). From it, mid-ranks are ``below + (t + 1) / 2``, tie terms are
``sum(t^3 - t)`` and the order statistic at zero-based position ``j`` is the
value with ``below <= j < below + t``.

The table is built without a window over a whole group:

1. distinct values are counted, which collapses ties and hot keys;
2. the counts are range-partitioned by group and value and stored with the
   number of their partition, the bucket;
3. the row total of each bucket, a small table, gives each bucket the number of
   rows of the lower ones;
4. each bucket is ranked by a window of its own, in parallel, and shifted by
   that number.

The input is read once, for the stored counts. Quantiles need only the buckets
that hold their order statistics, so only those are sorted.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.stages import materialize

# Values that one in this many rows holds, of which there are as many at most, count as frequent.
FREQUENT_ONE_IN = 1000


def _buckets(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null value within each group, as (by..., value, t)."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("t")))


class _Layout:
    """Stored counts of a column with their buckets, and the buckets' offsets on the driver."""

    def __init__(self, counts: DataFrame, value: str, by: Sequence[str]):
        self.spark = counts.sparkSession
        self.value = value
        self.by = list(by)
        self.key_fields = [counts.schema[c] for c in self.by]
        self.bucketed = materialize(
            counts.repartitionByRange(_buckets(counts), *self.by, value)
            .withColumn("_bucket", F.spark_partition_id()))
        per_key: dict[tuple, list[tuple[int, int]]] = {}
        for r in (self.bucketed.groupBy(*self.by, "_bucket").agg(F.sum("t").alias("_tot"))
                  .collect()):
            per_key.setdefault(tuple(r[c] for c in self.by), []).append((r["_bucket"], r["_tot"]))
        self.offsets: dict[tuple, list[tuple[int, int, int]]] = {}
        self.sizes: dict[tuple, int] = {}
        for key, buckets in per_key.items():
            running = 0
            spans = []
            for bucket, tot in sorted(buckets):
                spans.append((bucket, running, int(tot)))
                running += int(tot)
            self.offsets[key] = spans
            self.sizes[key] = running

    def _key_schema(self, extra: list[T.StructField]) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in self.key_fields]
                            + extra)

    def offsets_frame(self, buckets: set | None = None) -> DataFrame:
        rows = [(*k, b, off) for k, spans in self.offsets.items() for b, off, _ in spans
                if buckets is None or (k, b) in buckets]
        return self.spark.createDataFrame(
            rows, self._key_schema([T.StructField("_bucket", T.IntegerType()),
                                    T.StructField("_offset", T.LongType())]))

    def ranked(self, buckets: set | None = None) -> DataFrame:
        """(by..., value, t, below), for all buckets or only the given (key, bucket) pairs."""
        inside = Window.partitionBy(*self.by, "_bucket").orderBy(self.value).rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = self.offsets_frame(buckets)
        base = self.bucketed
        if buckets is not None:
            base = base.join(F.broadcast(offsets.select(*self.by, "_bucket")),
                             on=[*self.by, "_bucket"], how="left_semi")
        local = base.withColumn("_local", F.coalesce(F.sum("t").over(inside), F.lit(0)))
        return (local.join(F.broadcast(offsets), on=[*self.by, "_bucket"])
                .select(*self.by, self.value, "t",
                        (F.col("_offset") + F.col("_local")).alias("below")))

    def bucket_of(self, key: tuple, position: int) -> int:
        spans = self.offsets[key]
        starts = [off for _, off, _ in spans]
        return spans[bisect.bisect_right(starts, position) - 1][0]


def ranks_from_counts(counts: DataFrame, value: str, by: Sequence[str] = (),
                      count_col: str = "t") -> DataFrame:
    """Turn (by..., value, count) into (by..., value, t, below).

    ``below`` is the number of rows of the group whose value is strictly
    smaller. Group keys must not be null.
    """
    counts = counts.select(*by, value, F.col(count_col).cast("long").alias("t"))
    return _Layout(counts, value, by).ranked()


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, t, below) for the non-null values of ``value``."""
    return ranks_from_counts(value_counts(df, value, by), value, by)


def mid_rank(below: Column | str = "below", t: Column | str = "t") -> Column:
    """Mean of the 1-based ranks a group of ties would occupy."""
    below = F.col(below) if isinstance(below, str) else below
    t = F.col(t) if isinstance(t, str) else t
    return below.cast("double") + (t.cast("double") + 1.0) / 2.0


def with_mid_ranks(rows: DataFrame, counts: DataFrame, value: str, name: str,
                   by: Sequence[str] = ()) -> DataFrame:
    """``rows`` and, as ``name``, the mid-rank of their ``value`` within each group.

    ``counts`` holds (by..., value, t) as from :func:`value_counts`. Frequent
    values get their ranks from a broadcast table, and their rows are dealt over
    all tasks of the join that ranks the others. Values and group keys must not be null.
    """
    layout = _Layout(counts, value, by)
    least = sum(layout.sizes.values()) / FREQUENT_ONE_IN
    ranks = layout.ranked().select(*by, value, "t", mid_rank().alias("_rank"))
    frequent = ranks.where(F.col("t") >= least).select(*by, value, F.col("_rank").alias("_known"))
    others = ranks.where(F.col("t") < least).select(*by, value, "_rank",
                                                    F.xxhash64(value).alias("_deal"))
    deal = F.when(F.col("_known").isNull(), F.xxhash64(value)).otherwise(F.xxhash64(*rows.columns))
    return (rows.join(F.broadcast(frequent), [*by, value], "left").withColumn("_deal", deal)
            .join(others, [*by, value, "_deal"], "left")
            .select(*rows.columns, F.coalesce("_known", "_rank").alias(name)))


def tie_term(t: Column | str = "t") -> Column:
    """sum(t^3 - t) over tie groups, in double so it cannot overflow."""
    t = F.col(t) if isinstance(t, str) else t
    td = t.cast("double")
    return F.sum(td * td * td - td)


def interpolate(v0: float, v1: float, frac: float) -> float:
    """The point a fraction of the way from ``v0`` to ``v1``."""
    diff = v1 - v0
    return v1 - diff * (1.0 - frac) if frac >= 0.5 else v0 + diff * frac


def quantiles_from_counts(counts: DataFrame, value: str, probs: Sequence[float],
                          by: Sequence[str] = (), name: str = "quantiles") -> DataFrame:
    """Exact quantiles per group by linear interpolation at position (n - 1) p.

    Returns a small table (by..., n, name) with ``name`` an array of doubles in
    the order of ``probs``; only the buckets holding the needed order
    statistics are ranked.
    """
    by = list(by)
    layout = _Layout(counts.select(*by, value, "t"), value, by)
    wanted: dict[tuple, list[tuple[int, int, float]]] = {}
    needed = set()
    for key, n in layout.sizes.items():
        spec = []
        for p in probs:
            pos = (n - 1) * float(p)
            j0 = int(pos // 1)
            j1 = min(j0 + 1, n - 1)
            spec.append((j0, j1, pos - j0))
            needed.add((key, layout.bucket_of(key, j0)))
            needed.add((key, layout.bucket_of(key, j1)))
        wanted[key] = spec
    spark = counts.sparkSession
    schema = layout._key_schema([T.StructField("n", T.LongType()),
                                 T.StructField(name, T.ArrayType(T.DoubleType()))])
    if not wanted:
        return spark.createDataFrame([], schema)
    positions = sorted({j for spec in wanted.values() for j0, j1, _ in spec for j in (j0, j1)})
    ranked = layout.ranked(needed)
    pos_col = F.array(*[F.lit(j) for j in positions])
    hits = (ranked.withColumn("_hit", F.filter(pos_col, lambda j: (F.col("below") <= j)
                                               & (j < F.col("below") + F.col("t"))))
            .where(F.size("_hit") > 0)
            .select(*by, F.col(value).cast("double").alias("_v"), F.explode("_hit").alias("_j"))
            .collect())
    at = {(tuple(r[c] for c in by), r["_j"]): r["_v"] for r in hits}
    rows = []
    for key, spec in wanted.items():
        qs = [interpolate(at[(key, j0)], at[(key, j1)], frac) for j0, j1, frac in spec]
        rows.append((*key, layout.sizes[key], qs))
    return spark.createDataFrame(rows, schema)


def quantiles_from_ranks(ranks: DataFrame, value: str, probs: Sequence[float],
                         by: Sequence[str] = (), name: str = "quantiles") -> DataFrame:
    """Exact quantiles from a (by..., value, t, ...) table of counted values."""
    return quantiles_from_counts(ranks.select(*by, value, "t"), value, probs, by, name)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    name: str = "quantiles") -> DataFrame:
    """Exact interpolated quantiles of ``value`` (cast to double) per group."""
    base = df.select(*by, F.col(value).cast("double").alias(value))
    return quantiles_from_counts(value_counts(base, value, by), value, probs, by, name)
