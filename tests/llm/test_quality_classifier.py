"""Quality classifier on small texts made up for the tests, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import corpus, quality_classifier as qc

SCHEMA = "doc_id long, text string, label int, score string"


def _fitted(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return qc.fit_quality(table.drop("label"), table.drop("text"))


def _scores(spark, model, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = df.select("doc_id", qc.score_quality(spark, model, F.col("text")).alias("s")).collect()
    return [r["s"] for r in sorted(rows)]


def test_parts_good_from_poor_texts(spark):
    rows = [(i, f"a calm sentence about number {i}", 1, "x") for i in range(60)]
    rows += [(100 + i, f"BUY!!! NOW {i} $$$", 0, "x") for i in range(60)]
    rows += [(300, None, 1, "x"), (301, "no label", None, "x"), (None, "unknown", 7, "x")]
    model = _fitted(spark, rows + rows[:5])
    found = _scores(spark, model, ["a calm word", "$$$ BUY!!!", "", None, "a calm word " * 200_000])
    assert found[0] > 0.5 > found[1] and found[4] > 0.5
    assert found[2] == found[3] and all(0 <= s <= 1 for s in found)


@pytest.mark.parametrize("rows, share", [
    ([], 1 / 2), ([(i, "good", 1, "x") for i in range(3)], 4 / 5), ([(1, "poor", 0, "x")], 1 / 3)])
def test_without_both_labels_all_score_the_share_of_good_texts(spark, rows, share):
    model = _fitted(spark, rows)
    np.testing.assert_allclose(_scores(spark, model, ["any", None]), share)


def test_indicators_are_the_distinct_buckets():
    indicators = qc.Indicators()
    for text in ["", "a", "aaaa", "abcabc", "é€😀" * 50, "\ud800"]:
        data = text.encode("utf-8", "surrogatepass")
        grams = {(n, data[i:i + n]) for n in qc.ORDERS for i in range(len(data) - n + 1)}
        want = {((int.from_bytes(g, "big") + n) * 0x9E3779B1 % 2**32) >> (32 - qc.BUCKET_BITS)
                for n, g in grams}
        found = indicators.of(text).tolist()
        assert len(found) == len(set(found)) and set(found) == want


def test_descent_reaches_the_optimum():
    """At the optimum of the squared hinge loss, its gradient is zero."""
    rng = np.random.default_rng(5)
    rows = [rng.choice(50, 8, replace=False) for _ in range(80)]
    values = [rng.standard_normal(8) for _ in rows]
    sign = rng.choice([-1, 1], len(rows))
    weight, bias = qc.descend(rows, values, sign, passes=3000, least_change=1e-9)
    slope, slope_bias = weight.copy(), bias
    for r, v, s in zip(rows, values, sign):
        short = 2 * s * max(0.0, 1 - s * (weight[r] @ v + bias))
        slope[r] -= short * v
        slope_bias -= short
    assert np.abs(slope).max() < 1e-6 and abs(slope_bias) < 1e-6


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = corpus.score_document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    right = found.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    shares = dict(tuple(r) for r in right.collect())
    assert shares[1] > 0.95 and shares[0] > 0.6
