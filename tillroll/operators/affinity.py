"""Products that are bought together more often than by chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import config
from tillroll.functions.rules import is_type
from tillroll.sources.stages import materialize

# Codes of one invoice that are paired within one row; longer invoices are split.
BLOCK = 200
# The most frequent codes, whose pairs each task counts in a table of its own (67 MB).
FREQUENT = 4096


def _numbered(sold: DataFrame, min_lines: int, frequent: int) -> DataFrame:
    """A number for each stock code, the lowest for those on most lines; below 0 if on too few."""
    counted = materialize(sold.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines")))
    order = (F.col("lines").desc(), F.col("stock_code"))
    # The window spans the frequent codes only.
    first = counted.orderBy(*order).limit(frequent).select(
        "stock_code", (F.row_number().over(Window.orderBy(*order)) - 1).alias("place"))
    other = F.monotonically_increasing_id() + frequent
    # Storing the numbers fixes them.
    return materialize(counted.join(F.broadcast(first), "stock_code", "left").select(
        "stock_code", F.when(F.col("lines") < min_lines, -other)
        .otherwise(F.coalesce("place", other)).alias("code")))


def _baskets(held: DataFrame, block: int) -> DataFrame:
    """Rows of codes to be paired, from one row of codes per invoice.

    An invoice with more than ``block`` codes is cut into blocks, and each two of its
    blocks make a row of their own, so that other tasks can take a share of its pairs. In
    such a row the first ``own`` codes are paired with the others only; 0 stands for all pairs.
    """
    codes = held.select(F.filter("codes", lambda c: c >= 0).alias("codes"))
    whole = codes.where(F.size("codes").between(2, block)).select("codes", F.lit(0).alias("own"))
    part = lambda start: F.slice("codes", F.col(start) + 1, F.lit(block))
    cut = (codes.where(F.size("codes") > block)
           .select("codes", F.explode(F.sequence(F.lit(0), F.size("codes") - 1, F.lit(block))).alias("i"))
           .select("codes", "i", F.explode(F.sequence("i", F.size("codes") - 1, F.lit(block))).alias("j"))
           .select(F.when(F.col("i") == F.col("j"), part("i")).otherwise(F.concat(part("i"), part("j")))
                   .alias("codes"), F.when(F.col("i") == F.col("j"), 0).otherwise(block).alias("own")))
    return whole.unionByName(cut.repartition("codes"))


def _paired(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a batch of baskets, smaller code first: each code's first partner, then its second, ..."""
    codes = batch.column(0).flatten().to_numpy()
    sizes = batch.column(0).value_lengths().to_numpy().astype(np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    own = np.repeat(batch.column(1).to_numpy(), sizes)
    place = np.arange(len(codes))
    others = ends - np.repeat(sizes, sizes) + own
    partner = np.where(own == 0, place + 1, np.where(place < others, others, ends))
    left = np.flatnonzero(partner < ends)
    while len(left):
        a, b = codes[left], codes[partner[left]]
        yield np.minimum(a, b), np.maximum(a, b)
        partner[left] += 1
        left = left[partner[left] < ends[left]]


def _pair_counts(baskets: DataFrame, frequent: int) -> DataFrame:
    """Rows of (a, b, pair_invoices): how many baskets hold both codes, a < b.

    Pairs of codes below ``frequent`` are counted in one table per task, whose rows are
    then added up. Pairs with another code are grouped one by one.
    """
    def tables(batches):
        table = np.zeros(frequent * (frequent - 1) // 2, np.int64)
        for batch in batches:
            for a, b in _paired(batch):
                if len(b) and b.max() >= frequent:
                    a, b = a[b < frequent], b[b < frequent]
                np.add.at(table, b * (b - 1) // 2 + a, 1)
        for b in range(1, frequent):
            row = table[b * (b - 1) // 2:b * (b + 1) // 2]
            if row.any():
                yield pa.RecordBatch.from_pydict({"b": pa.array([b]), "row": pa.array([row.tobytes()])})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_buffer(), np.int64) for row in group["row"])
        a = np.flatnonzero(total)
        return pa.table({"a": a, "b": np.full(len(a), group["b"][0].as_py()), "pair_invoices": total[a]})

    def others(batches):
        for batch in batches:
            for a, b in _paired(batch):
                rare = b >= frequent
                if rare.any():
                    yield pa.RecordBatch.from_arrays([pa.array(a[rare]), pa.array(b[rare])], names=["a", "b"])

    often = (baskets.mapInArrow(tables, "b long, row binary")
             .groupBy("b").applyInArrow(add, "a long, b long, pair_invoices long"))
    rarely = (baskets.where(F.array_max("codes") >= frequent).mapInArrow(others, "a long, b long")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("pair_invoices")))
    return often.unionByName(rarely)


def product_affinity(txn: DataFrame, min_invoices: int = 10, block: int = BLOCK,
                     frequent: int = FREQUENT) -> DataFrame:
    """Pairs of stock codes that at least ``min_invoices`` invoices hold, with their lift.

    An invoice holds a code if it has a sale line of it. The expected number of
    invoices allows for their length: codes meet by chance more often when some
    invoices are very long. Only pairs above it are returned. Codes on fewer than
    ``min_invoices`` invoices can't be part of such a pair and are left out early.
    """
    sold = txn.where(is_type(config.SALE) & F.col("invoice").isNotNull()
                     & F.col("stock_code").isNotNull()).select("invoice", "stock_code")
    numbers = _numbered(sold, min_invoices, frequent)
    held = materialize(sold.join(numbers, "stock_code").groupBy("invoice")
                       .agg(F.collect_set("code").alias("codes")))
    codes = materialize(held.select(F.explode("codes").alias("code")).groupBy("code")
                        .agg(F.count(F.lit(1)).alias("invoices")).join(numbers, "code"))
    size = F.size("codes").cast("double")
    chance = held.agg((F.sum(size * (size - 1)) / F.sum(size) ** 2).alias("chance"))
    together = (_pair_counts(_baskets(held, block), frequent)
                .where(F.col("pair_invoices") >= min_invoices))
    side = lambda key: codes.select(F.col("code").alias(key), F.struct(
        F.col("stock_code").alias("name"), "invoices").alias(f"of_{key}"))
    named = (together.join(side("a"), "a").join(side("b"), "b").crossJoin(F.broadcast(chance))
             .select("pair_invoices", "chance", F.least("of_a", "of_b").alias("x"),
                     F.greatest("of_a", "of_b").alias("y")))
    pair = F.col("pair_invoices")
    return (named.withColumn("expected_invoices", F.col("x.invoices").cast("double")
                             * F.col("y.invoices") * F.col("chance"))
            .where(pair > F.col("expected_invoices"))
            .select(F.col("x.name").alias("stock_code_a"), F.col("y.name").alias("stock_code_b"),
                    "pair_invoices", F.col("x.invoices").alias("invoices_a"),
                    F.col("y.invoices").alias("invoices_b"), "expected_invoices",
                    (pair / F.col("expected_invoices")).alias("lift"),
                    (pair * 100.0 / F.col("x.invoices")).alias("pct_a_with_b"),
                    (pair * 100.0 / F.col("y.invoices")).alias("pct_b_with_a")))
