"""Quality rules: counts of each text, and its divergence from what a language looks like.

A language reference holds the shares of character classes and of common words
over all texts of that language. A text is compared with every reference by
Jensen-Shannon distance, and the nearest one decides. Short texts give noisy
histograms, so texts below a least length fail at once and the limit is wider
for those not far above it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
COMMON_WORDS = 40
# Distinct words that a partition counts before it hands the counts on.
_TRACKED_WORDS = 200_000

CLASSES = ("lower", "upper", "digit", "space", "symbol", "punctuation", "beyond_ascii")

COUNTS_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, char_distance double, word_distance double")


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules. A distance lies between 0 (same) and 1 (nothing in common).

    A short text's word shares differ from its language's by chance, which fades
    with the root of its length; ``word_distance_noise`` allows for that.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.28
    max_word_distance: float = 0.25
    word_distance_noise: float = 1.1


@dataclass(frozen=True)
class References:
    """Shares by language: character classes, and common words with the rest at the end."""

    char_shares: np.ndarray
    words: tuple[tuple[bytes, ...], ...]
    word_shares: tuple[np.ndarray, ...]


def _class_of(byte: int) -> int | None:
    char = chr(byte)
    if byte >= 0xC0:
        return 6
    if byte >= 0x80:
        return None  # a later byte of a character that is counted already
    return (0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit()
            else 3 if char in WHITE_SPACE else 4 if char in SYMBOLS else 5)


_CLASS_OF_BYTE = np.zeros((256, len(CLASSES)))
for _byte in range(256):
    if (_class := _class_of(_byte)) is not None:
        _CLASS_OF_BYTE[_byte, _class] = 1


def char_histogram(data: bytes) -> np.ndarray:
    """Characters of UTF-8 ``data`` by class."""
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF_BYTE


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance between distributions along the last axis."""
    middle = (shares + reference) / 2
    part = lambda p: np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) /
                                                 np.where(middle > 0, middle, 1)), 0).sum(axis=-1)
    return np.sqrt(np.clip((part(shares) + part(reference)) / 2, 0, 1))


def language_references(documents: DataFrame, common_words: int = COMMON_WORDS) -> References:
    """Learn a reference per language from all texts with a lang.

    All words count. A partition hands its counts on whenever it holds many
    distinct words, so memory stays bounded and the sums are exact.
    """
    def counts(words: dict[str, Counter], chars: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for lang, seen in words.items():
            yield pd.DataFrame({
                "lang": lang, "item": [*CLASSES, "words", *(w.decode() for w in seen)],
                "is_word": [False] * (len(CLASSES) + 1) + [True] * len(seen),
                "n": [*chars[lang].astype(int), seen.total(), *seen.values()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        chars: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                data = text.encode()
                seen = words.setdefault(lang, Counter())
                seen.update(data.lower().split())
                chars[lang] = chars.get(lang, 0) + char_histogram(data)
            if sum(map(len, words.values())) > _TRACKED_WORDS:
                yield from counts(words, chars)
                words, chars = {}, {}
        yield from counts(words, chars)

    counted = (documents.select("lang", "text").dropna()
               .mapInPandas(count, "lang string, item string, is_word boolean, n long")
               .groupBy("lang", "item", "is_word").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "item")
    rows = (counted.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= max(common_words, len(CLASSES) + 1))
            .orderBy("lang", "is_word", "place").toPandas())
    char_shares, words, word_shares = [], [], []
    for _, group in rows.groupby("lang"):
        totals = group[~group["is_word"]].set_index("item")["n"]
        top = group[group["is_word"]].head(common_words)
        if not totals["words"]:
            continue
        chars = totals[list(CLASSES)].to_numpy(float)
        char_shares.append(chars / chars.sum())
        words.append(tuple(w.encode() for w in top["item"]))
        shares = top["n"].to_numpy(float) / totals["words"]
        word_shares.append(np.append(shares, max(0.0, 1 - shares.sum())))
    return References(np.array(char_shares), tuple(words), tuple(word_shares))


def count_repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def count_dup_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(texts: list[str], references: References) -> pd.DataFrame:
    """The fields of COUNTS_TYPE for each text; distances are 0 without words or references."""
    rows, chars, commons = [], [], []
    for text in texts:
        data = text.encode()
        words = data.split()  # of bytes, this splits at ASCII white space only
        white = sum(map(text.count, WHITE_SPACE))
        rows.append((len(words), len(text) - white, sum(map(text.count, SYMBOLS)),
                     count_dup_lines(text), count_repeat_words(words)))
        chars.append(char_histogram(data))
        times = Counter(data.lower().split())
        commons.append([[times[w] for w in common] for common in references.words])
    names = [field.split()[0] for field in COUNTS_TYPE.split(", ")]
    found = pd.DataFrame(rows, columns=names[:5])
    found["char_distance"] = found["word_distance"] = 0.0
    if rows and references.words:
        some = found["n_words"].to_numpy() > 0
        shares = np.array(chars)[:, None, :] / np.maximum(np.array(chars).sum(axis=1), 1)[:, None, None]
        found["char_distance"] = distance(shares, references.char_shares).min(axis=1) * some
        nearest = np.ones(len(rows))
        for i, reference in enumerate(references.word_shares):
            own = np.array([c[i] for c in commons]) / np.maximum(found[["n_words"]].to_numpy(), 1)
            rest = np.clip(1 - own.sum(axis=1, keepdims=True), 0, 1)
            nearest = np.minimum(nearest, distance(np.hstack([own, rest]), reference))
        found["word_distance"] = nearest * some
    return found


def judge_quality(spark: SparkSession, references: References, text: Column,
                  limits: QualityLimits = QualityLimits()) -> Column:
    """Struct of the counts of COUNTS_TYPE, base_failed and kept for each text.

    ``base_failed``: too few words, or too large a share of them in repeated
    three-word windows. ``kept``: not failed, and near enough to a language
    reference. A null text counts as empty, so it fails. Equal texts get equal
    verdicts.
    """
    shared = spark.sparkContext.broadcast(references)

    @F.pandas_udf(f"{COUNTS_TYPE}, base_failed boolean, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = measure(texts.tolist(), shared.value)
        n_words = found["n_words"]
        found["base_failed"] = ((n_words < limits.min_words) | (
            found["n_repeat_words"] * 100 > n_words * limits.max_repeat_percent))
        noise = limits.word_distance_noise / np.sqrt(np.maximum(n_words, 1))
        found["kept"] = (~found["base_failed"]
                         & (found["char_distance"] <= limits.max_char_distance)
                         & (found["word_distance"] <= limits.max_word_distance + noise))
        return found

    return judge(F.coalesce(text, F.lit("")))
