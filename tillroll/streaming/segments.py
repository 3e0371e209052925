"""Customer segments kept current as feed lines arrive.

Quintile edges depend on all customers, so a few new lines can move a customer
who bought nothing. Each batch therefore updates stored counts of customers per
value by what changed, and reads the new edges off them without ranking everyone
again. Every table has one part per batch, which a replay replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.rules import bins_below, frequency_score, segment_label
from tillroll.operators.ranks import interpolate
from tillroll.operators.segments import interior_probs
from tillroll.sources.stages import materialize, read_stage_if_any
from tillroll.streaming.feed import batch_path, run_deduplicated
from tillroll.streaming.jobs import CustomerUpsert

BINS = 5
RANGES = 100


class StoredCounts:
    """Rows per (metric, value), stored by batch as differences and cut into ranges of values.

    The total of each range says which of them hold the order statistics of a quantile;
    only their values are read. Ranges are cut from the first values and stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bounds_path = f"{root}/bounds"
        self.counts = f"{root}/counts"
        self.totals = f"{root}/totals"

    def start(self, values: DataFrame) -> None:
        """Cut the ranges by ``values`` (metric, value) and store their counts as batch -1."""
        cuts = [i / RANGES for i in range(1, RANGES)]
        (values.groupBy("metric").agg(F.percentile_approx("value", cuts, 10_000).alias("bounds"))
         .write.mode("overwrite").parquet(self.bounds_path))
        self.add(values.withColumn("n", F.lit(1)), -1)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store how many rows (n, possibly negative) a batch adds per (metric, value)."""
        # Two rows at most: one for each metric.
        bounds = F.broadcast(self.spark.read.parquet(self.bounds_path))
        path = batch_path(self.counts, batch_id)
        (changes.groupBy("metric", "value").agg(F.sum("n").alias("n")).where("n <> 0")
         .join(bounds, "metric", "left")
         .withColumn("part", F.size(F.filter(F.coalesce("bounds", F.array().cast("array<double>")),
                                             lambda b: b < F.col("value"))))
         .select("metric", "part", "value", "n").sortWithinPartitions("metric", "part")
         .write.mode("overwrite").parquet(path))
        (self.spark.read.parquet(path).groupBy("metric", "part").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(batch_path(self.totals, batch_id)))

    def quantiles(self, metric: str, probs: Sequence[float], batch_id: int,
                  shift: float = 0) -> list[float]:
        """Exact interpolated quantiles of value + ``shift`` after ``batch_id``.

        Empty where nothing is counted.
        """
        known = (F.col("metric") == metric) & (F.col("batch_id") <= batch_id)
        sizes = sorted(self.spark.read.parquet(self.totals).where(known)
                       .groupBy("part").agg(F.sum("n").alias("n")).collect())
        total = sum(r["n"] for r in sizes)
        if not total:
            return []
        points = [((total - 1) * p // 1, (total - 1) * p % 1) for p in probs]
        places = {int(j) for low, _ in points for j in (low, min(low + 1, total - 1))}
        starts, below = {}, 0
        for part, n in sizes:
            if any(below <= j < below + n for j in places):
                starts[part] = below
            below += n
        inside = Window.partitionBy("part").orderBy("value")
        start = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in starts.items()
                                            for x in pair]), F.col("part").cast("long"))
        hits = (self.spark.read.parquet(self.counts).where(known & F.col("part").isin(*starts))
                .groupBy("part", "value").agg(F.sum("n").alias("n")).where("n > 0")
                .withColumn("end", start + F.sum("n").over(inside))
                .select("value", F.explode(F.filter(
                    F.lit(sorted(places)), lambda j: (j >= F.col("end") - F.col("n"))
                    & (j < F.col("end")))).alias("place")).collect())
        at = {r["place"]: r["value"] + shift for r in hits}
        return [interpolate(at[int(low)], at[int(min(low + 1, total - 1))], rest)
                for low, rest in points]


@dataclass(frozen=True)
class Edges:
    """The snapshot date with the recency and monetary edges that hold on it."""

    snapshot: dt.date
    recency: list[float]
    monetary: list[float]

    def scores(self, customer: Column) -> dict[str, Column]:
        """RFM values, scores and segment of a struct of customer columns."""
        recency = F.datediff(F.lit(self.snapshot), F.to_date(customer["last_purchase_date"]))
        edges = lambda found: F.lit(found) if found else F.array().cast("array<double>")
        r = (F.lit(BINS + 1) - bins_below(recency.cast("double"), edges(self.recency))).cast("int")
        f = frequency_score(customer["sale_order_count"])
        m = bins_below(customer["net_revenue"].cast("double"), edges(self.monetary))
        return {"recency_days": recency.cast("int"), "frequency": customer["sale_order_count"],
                "monetary": customer["net_revenue"], "r_score": r, "f_score": f, "m_score": m,
                "segment": segment_label(r, f, m)}


def _snapshot(latest: dt.datetime) -> dt.date:
    """The day after the latest line."""
    return latest.date() + dt.timedelta(days=1)


RFM_INPUT = ("last_purchase_date", "sale_order_count", "net_revenue")


class SegmentFeed:
    """Stored customers, value counts, edges and moves between segments, by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = CustomerUpsert(spark, root)
        self.counts = StoredCounts(spark, root)
        self.edges_root = f"{root}/edges"
        self.moves = f"{root}/moves"

    def _buyers(self, customers: DataFrame) -> DataFrame:
        return (customers.where("sale_order_count > 0")
                .select("customer_id", F.struct(*RFM_INPUT).alias("now")))

    @staticmethod
    def _values(buyers: DataFrame) -> DataFrame:
        """One row per metric. Minus the purchase day orders customers as recency does."""
        day = -F.unix_date(F.to_date("now.last_purchase_date")).cast("double")
        return buyers.select(F.explode(F.array(
            F.struct(F.lit("recency").alias("metric"), day.alias("value")),
            F.struct(F.lit("monetary").alias("metric"),
                     F.col("now.net_revenue").cast("double").alias("value")))).alias("v")).select("v.*")

    def edges(self, batch_id: int) -> Edges:
        """The edges stored for a batch."""
        row = self.spark.read.parquet(batch_path(self.edges_root, batch_id)).first()
        return Edges(_snapshot(row["latest_ts"]), row["recency"], row["monetary"])

    def _store_edges(self, latest: dt.datetime, batch_id: int) -> None:
        probs = interior_probs(BINS)
        days = (_snapshot(latest) - dt.date(1970, 1, 1)).days
        recency = self.counts.quantiles("recency", probs, batch_id, shift=days)
        monetary = self.counts.quantiles("monetary", probs, batch_id)
        (self.spark.createDataFrame(
            [(latest, recency, monetary)],
            "latest_ts timestamp_ntz, recency array<double>, monetary array<double>")
         .coalesce(1).write.mode("overwrite").parquet(batch_path(self.edges_root, batch_id)))

    def start(self, txn: DataFrame) -> None:
        """Build everything from the extract, unless an earlier run has done so."""
        if read_stage_if_any(self.spark, batch_path(self.edges_root, -1)) is None:
            self.store.initial(txn)
            self.counts.start(self._values(self._buyers(self.store.table(-1))))
            self._store_edges(txn.agg(F.max("invoice_ts")).first()[0], -1)

    def merge(self, lines: DataFrame, batch_id: int) -> None:
        """Bring customers, counts and edges up to date and record who changed segment."""
        lines = materialize(lines)
        self.store.merge(lines, batch_id)
        touched = self._buyers(self.spark.read.parquet(batch_path(self.store.customers, batch_id)))
        known = self._buyers(self.store.table(batch_id - 1))
        earlier = materialize(touched.select("customer_id").join(
            known.withColumnRenamed("now", "before"), "customer_id", "left"))
        gone = earlier.where("before is not null").select(F.col("before").alias("now"))
        self.counts.add(self._values(touched).withColumn("n", F.lit(1)).unionByName(
            self._values(gone).withColumn("n", F.lit(-1))), batch_id)
        last = self.spark.read.parquet(batch_path(self.edges_root, batch_id - 1)).first()["latest_ts"]
        newest = lines.agg(F.max("invoice_ts")).first()[0]
        self._store_edges(max(t for t in (last, newest) if t is not None), batch_id)
        self._store_moves(earlier, batch_id)

    def _store_moves(self, earlier: DataFrame, batch_id: int) -> None:
        """Compare segments before and after; untouched customers have one row for both."""
        old, new = self.edges(batch_id - 1), self.edges(batch_id)
        both = (self._buyers(self.store.table(batch_id))
                .join(earlier.withColumn("touched", F.lit(True)), "customer_id", "left")
                .withColumn("before", F.when(F.col("touched"), F.col("before"))
                            .otherwise(F.col("now"))))
        (both.select("customer_id", F.when(F.col("before").isNotNull(),
                                           old.scores(F.col("before"))["segment"])
                     .alias("segment_from"), new.scores(F.col("now"))["segment"].alias("segment_to"),
                     F.lit(new.snapshot).alias("snapshot_date"))
         .where(~F.col("segment_from").eqNullSafe(F.col("segment_to")))
         .write.mode("overwrite").parquet(batch_path(self.moves, batch_id)))

    def table(self) -> DataFrame:
        """Current segments, and those that the extract alone gave."""
        last = self.spark.read.parquet(self.edges_root).agg(F.max("batch_id")).first()[0]
        start, now = self.edges(-1), self.edges(last)
        first = self._buyers(self.store.table(-1))
        before = first.select("customer_id",
                              start.scores(F.col("now"))["segment"].alias("segment_before"))
        current = self._buyers(self.store.table(last))
        return (current.select("customer_id", *[c.alias(name) for name, c in
                                                now.scores(F.col("now")).items()])
                .join(before, "customer_id", "left")
                .withColumn("moved", F.col("segment") != F.col("segment_before")))


def customer_segments(spark: SparkSession, txn: DataFrame, source: str, root: str, checkpoint: str,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Segments over the extract plus every deduplicated feed line, and who moved since the extract."""
    feed = SegmentFeed(spark, root)
    feed.start(txn)
    run_deduplicated(spark, source, checkpoint, feed.merge, files_per_batch)
    return feed.table()
