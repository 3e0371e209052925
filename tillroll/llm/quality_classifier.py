"""Quality classifier: a linear support vector machine on n-grams weighted by naive Bayes.

A text is the set of its byte n-grams, hashed to buckets. Each bucket is scaled
by the log-ratio of its shares among good and poor texts. On these features a
hinge-loss model is fitted by dual coordinate descent, one text at a time. Texts
set aside turn its margins into probabilities. The fit takes a sample of bounded
size; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Labelled texts that the model is fitted on at most, about.
FIT_TEXTS = 20_000
# Every so many texts of the sample serve to calibrate the scores.
CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratio and weight of each bucket, and how a margin becomes a probability."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float


class Indicators:
    """Finds the distinct buckets of a text's n-grams without sorting them."""

    def __init__(self) -> None:
        self._last = np.zeros(BUCKETS, dtype=np.int64)

    def of(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        found, gram = [], np.zeros(len(data) + 1, dtype=np.uint32)
        for order in range(1, min(max(ORDERS), len(data)) + 1):
            gram = (gram[:len(data) - order + 1] << np.uint32(8)) | data[order - 1:]
            if order in ORDERS:
                mixed = (gram + np.uint32(order)) * np.uint32(0x9E3779B1)
                found.append(mixed >> np.uint32(32 - BUCKET_BITS))
        if not found:
            return np.empty(0, dtype=np.uint32)
        buckets = np.concatenate(found)
        place = np.arange(len(buckets))
        self._last[buckets] = place  # of equal buckets, one place stays
        return buckets[self._last[buckets] == place]


def descend(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, cost: float = 1.0,
            passes: int = 20, least_change: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of the squared hinge-loss model, by dual coordinate descent.

    Each step solves for one text's dual variable exactly. It ends when no gradient
    of a pass exceeds ``least_change``, or after ``passes``.
    """
    weight, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    diagonal = 1 / (2 * cost)
    curvature = np.array([v @ v + 1 + diagonal for v in values])
    order = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weight[rows[i]] @ values[i] + bias) - 1 + diagonal * dual[i]
            new = max(dual[i] - gradient / curvature[i], 0.0)
            if new != dual[i]:
                largest = max(largest, abs(gradient))
                step = (new - dual[i]) * sign[i]
                weight[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
        if largest < least_change:
            break
    return weight, bias


def calibrate(margin: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through labels over margins, by Newton steps.

    Labels count as slightly less than certain, so that parted classes give a finite slope.
    """
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    design = np.stack([margin, np.ones_like(margin)])
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        p = _logistic(found @ design)
        slope = design @ (p - target) + 1e-6 * found
        step = np.linalg.solve((design * (p * (1 - p))) @ design.T + 1e-6 * np.eye(2), slope)
        found = found - step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return max(float(found[0]), 0.0), float(found[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _features(buckets: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Values of a text's buckets, scaled to length one so that long texts don't outweigh others."""
    values = ratio[buckets]
    length = np.sqrt(values @ values)
    return values / length if length else values


def fit_texts_of(buckets: list[np.ndarray], label: np.ndarray) -> QualityModel:
    """Fit and calibrate on texts given by their buckets; some serve only to calibrate."""
    aside = np.arange(len(label)) % CALIBRATION_SHARE == 0
    learn, check = np.flatnonzero(~aside), np.flatnonzero(aside)
    counts = np.ones((2, BUCKETS))
    for i in learn:
        counts[label[i], buckets[i]] += 1
    log_share = np.log(counts / counts.sum(axis=1, keepdims=True))
    ratio = log_share[1] - log_share[0]
    rows = [buckets[i] for i in learn]
    weight, bias = descend(rows, [_features(r, ratio) for r in rows], 2 * label[learn] - 1)
    margin = np.array([weight[buckets[i]] @ _features(buckets[i], ratio) + bias for i in check])
    slope, offset = calibrate(margin, label[check])
    return QualityModel(ratio, weight, bias, slope, offset)


def fit_quality(documents: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) that ``labels`` (doc_id, label) marks 1 good or 0 poor.

    The fit takes about ``fit_texts`` of the labelled ids, chosen by their hash, so that
    only their texts move, to one task that a lost executor repeats. Other labels,
    null ids and null texts are left out. An id with several labels counts as poor if
    one of them says so, and of several texts with one id the first in order counts.
    With one label only, or none, every text later scores the share of good ones,
    a half where there are none.
    """
    labels = (labels.select("doc_id", F.col("label").cast("int").alias("label"))
              .where("doc_id is not null and label in (0, 1)"))
    share = min(1.0, fit_texts / max(labels.count(), 1))
    chosen = (labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
              .groupBy("doc_id").agg(F.min("label").alias("label")))
    sample = (documents.select("doc_id", "text").where("text is not null")
              .join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "label").agg(F.min("text").alias("text")))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indicators = Indicators()
        for batch in batches:
            yield pd.DataFrame({
                "draw": batch["draw"], "label": batch["label"],
                "buckets": [indicators.of(t).astype("<i4").tobytes() for t in batch["text"]]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame({"draw": [], "label": [], "buckets": []}), *batches])
        table = table.sort_values("draw")
        label = table["label"].to_numpy(int)
        good = int(label.sum())
        if 0 < good < len(label):
            model = fit_texts_of([np.frombuffer(b, "<i4") for b in table["buckets"]], label)
        else:
            model = QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0,
                                 float(np.log((good + 1) / (len(label) - good + 1))))
        yield pd.DataFrame({"ratio": [model.ratio.tobytes()], "weight": [model.weight.tobytes()],
                            "bias": [model.bias], "slope": [model.slope],
                            "offset": [model.offset]})

    found = (sample.select(F.xxhash64("doc_id").alias("draw"), "label", "text")
             .mapInPandas(index, "draw long, label int, buckets binary").repartition(1)
             .mapInPandas(fit, "ratio binary, weight binary, bias double, slope double, "
                               "offset double").first())
    return QualityModel(np.frombuffer(found["ratio"]), np.frombuffer(found["weight"]),
                        found["bias"], found["slope"], found["offset"])


def score_quality(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is good; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted, indicators = shared.value, Indicators()
        margins = np.full(len(texts), fitted.bias)
        for i, text in enumerate(texts):
            buckets = indicators.of(text)
            margins[i] += fitted.weight[buckets] @ _features(buckets, fitted.ratio)
        return pd.Series(_logistic(fitted.slope * margins + fitted.offset))

    return score(F.coalesce(text, F.lit("")))
