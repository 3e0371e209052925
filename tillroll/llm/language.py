"""Language identification: multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of labelled texts per language in one distributed
pass; only the summed counts (languages times buckets) reach the driver. The
matrix of log-probabilities is broadcast, and texts are scored a block at a
time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
UNDETERMINED = "und"
# Characters that one numpy block holds at most, unless a single text is longer.
BLOCK_CHARS = 1_000_000

# ASCII characters other than letters count as spaces, so digits and symbols carry no evidence.
_FOLD = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Language names with their log-priors and log-probabilities by bucket."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def text_blocks(texts: list[str], block_chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of consecutive texts of about ``block_chars`` characters in all."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= block_chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def ngram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram at each position, one array per order, and where each text starts.

    Each text gets two spaces before and one after, so no n-gram mixes two texts.
    """
    padded = [f"  {t.lower()} " for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(t) for t in padded])[:-1]))
    codes = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(codes < 128, _FOLD[np.minimum(codes, 127)], codes)
    n = len(codes) - max(ORDERS) + 1
    rolling = np.zeros(n, dtype=np.uint32)
    found = []
    for order in range(1, max(ORDERS) + 1):
        rolling = (rolling + codes[order - 1:order - 1 + n]) * np.uint32(0x9E3779B1)
        if order in ORDERS:
            found.append((rolling ^ (rolling >> 15)) * np.uint32(0x85EBCA77) >> (32 - BUCKET_BITS))
    return found, starts


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Fit on every row of ``documents`` whose text and lang are not null.

    The model has one row of 65,536 numbers per distinct lang. When no row is
    labelled, every text later counts as undetermined.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                rows[lang] = rows.get(lang, 0) + len(group)
                texts = group["text"].tolist()
                for part in text_blocks(texts):
                    for buckets in ngram_buckets(texts[part])[0]:
                        total += np.bincount(buckets, minlength=len(total))
        for lang, total in counts.items():
            yield pd.DataFrame({"lang": [lang], "texts": [rows[lang]], "counts": [total]})

    partial = (documents.select("lang", "text").dropna()
               .mapInPandas(count, "lang string, texts long, counts array<long>"))
    summed = (partial.select("lang", "texts", F.posexplode("counts").alias("bucket", "n"))
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
              .toPandas())
    if summed.empty:
        return LanguageModel((UNDETERMINED,), np.zeros(1), np.zeros((1, 1 << BUCKET_BITS)))
    table = summed.pivot(index="lang", columns="bucket", values="n").sort_index()
    texts = summed.groupby("lang")["texts"].first().sort_index().to_numpy(float)
    counts = table.to_numpy(float) + 0.5
    return LanguageModel(tuple(table.index), np.log(texts / texts.sum()),
                         np.log(counts / counts.sum(axis=1, keepdims=True)))


def score_texts(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text and its posterior probability."""
    best, score = [], []
    for part in text_blocks(texts):
        orders, starts = ngram_buckets(texts[part])
        logs = np.stack([
            prior + sum(np.add.reduceat(row[buckets], starts) for buckets in orders)
            for prior, row in zip(model.log_prior, model.log_prob)])
        top = logs.max(axis=0)
        best.append(logs.argmax(axis=0))
        score.append(1 / np.exp(logs - top).sum(axis=0))
    return (np.concatenate(best), np.concatenate(score)) if best else (np.array([], int),) * 2


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang and score (0 to 1) for each text.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score = score_texts(texts.tolist(), shared.value)
        return pd.DataFrame({"lang": [shared.value.languages[i] for i in best], "score": score})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict(F.when(has_letter, text).otherwise(""))
    return F.struct(F.when(has_letter, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
                    F.when(has_letter, found["score"]).otherwise(0.0).alias("score"))
