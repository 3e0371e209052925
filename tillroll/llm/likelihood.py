"""Likelihood of documents under models learnt from a corpus.

The main model is prediction by partial matching over bytes. Its trie holds the
contexts of up to ``ORDER`` bytes and the bytes that followed them. A byte that
did not follow the longest context escapes to the next shorter one, where the
bytes of the longer context are excluded. The trie is fixed after learning, so
each sequence of context and byte has one probability. Spark works it out once
for every sequence that occurs; contexts with the same last two bytes form a
branch of the trie, and branches are independent of each other.

The baseline is a unigram model over words.

Both models keep all that they counted. Only the most frequent sequences and
words go to every worker, up to a fixed number; the rest is looked up by joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.language import text_blocks
from tillroll.plans.stages import materialize

ORDER = 5
# Byte sequences and words that reach every worker at most.
SHARED_GRAMS = 1_000_000
SHARED_WORDS = 200_000
# Groups of branches that the trie is built in.
BRANCH_GROUPS = 512
END = b"\n"


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def byte_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """ORDER bytes of context and the byte after them, for each byte, and where each text starts.

    A text is given by its words. It counts as these with single spaces between
    them and an end byte. The context before its first byte consists of end bytes.
    """
    bodies = [b" ".join(words) + END for words in texts]
    data = b"".join(END * ORDER + b for b in bodies) + bytes(8)
    eight = np.ndarray(len(data) - 8 - ORDER, ">u8", data, strides=(1,))
    grams = (eight >> np.uint64(8 * (7 - ORDER))).astype(np.int64)
    lengths = np.array([len(b) for b in bodies])
    starts = np.cumsum(lengths + ORDER) - lengths - ORDER
    inside = np.ones(len(grams), dtype=bool)
    for i in range(ORDER):
        inside[starts[1:] - ORDER + i] = False
    return grams[inside], np.cumsum(lengths) - lengths


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted ``keys`` and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass(frozen=True)
class Level:
    """One order of the trie; contexts and grams (context and byte) are sorted.

    Numbers are natural logarithms: the total of a context, its mass for escapes,
    the total that is left of the next shorter context without the bytes seen
    here, and the count of a gram.
    """

    contexts: np.ndarray
    total: np.ndarray
    escape: np.ndarray
    shorter_total: np.ndarray
    grams: np.ndarray
    count: np.ndarray


def longer_contexts(levels: list[Level], grams: np.ndarray, times: np.ndarray) -> list[Level]:
    """``levels`` and the next order, from all grams of that length (sorted) and their counts."""
    contexts, place = np.unique(grams >> 8, return_inverse=True)
    per_context = lambda weights: np.bincount(place, weights, minlength=len(contexts))
    follows = per_context(None)
    shorter = np.ones(len(contexts))
    if levels:
        below, order = levels[-1], len(levels)
        up, _ = _find(below.contexts, contexts & ((1 << 8 * (order - 1)) - 1))
        same, _ = _find(below.grams, grams & ((1 << 8 * order) - 1))
        shorter = np.exp(below.total[up]) - per_context(np.exp(below.count[same]))
    return [*levels, Level(contexts, np.log(per_context(times) + follows), np.log(follows),
                           np.log(shorter), grams, np.log(times))]


def count_endings(grams: np.ndarray, times: np.ndarray,
                  n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``n_bytes`` bytes of all grams, sorted, and how often each occurs."""
    endings, place = np.unique(grams & ((1 << 8 * n_bytes) - 1), return_inverse=True)
    return endings, np.bincount(place, times, minlength=len(endings))


def gram_log10(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the bytes before it."""
    score = np.zeros(len(grams))
    left = np.full(len(grams), np.nan)  # log of the total that the next choice is made from
    open_ = np.ones(len(grams), dtype=bool)
    for order in range(len(levels) - 1, -1, -1):
        level = levels[order]
        place, known = _find(level.contexts, (grams >> 8) & ((1 << 8 * order) - 1))
        known &= open_
        left = np.where(known & np.isnan(left), level.total[place] if len(level.total) else 0, left)
        at, follows = _find(level.grams, grams & ((1 << 8 * (order + 1)) - 1))
        hit, miss = known & follows, known & ~follows
        score[hit] += level.count[at[hit]] - left[hit]
        score[miss] += level.escape[place[miss]] - left[miss]
        left[miss] = level.shorter_total[place[miss]]
        open_ &= ~hit
    score[open_] -= np.log(256 - len(levels[0].grams))
    return score / np.log(10)


def count_corpus(documents: DataFrame, learnt: Column) -> DataFrame:
    """How often each byte gram and word occurs: gram or word, learnt and n.

    ``n`` counts the grams of all texts, ``learnt`` those of the rows where the
    condition ``learnt`` holds. Words are counted in these rows only. The end of a
    text is the word ''. Null texts count as empty.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, learns = batch["text"].tolist(), batch["learns"].to_numpy(bool)
            times: Counter = Counter({b"": int(learns.sum())})
            parts = []
            for part in text_blocks(texts):
                words = [words_of(t) for t in texts[part]]
                for own, learn in zip(words, learns[part]):
                    if learn:
                        times.update(own)
                grams, starts = byte_grams(words)
                marks = np.repeat(learns[part], np.diff(np.append(starts, len(grams))))
                parts.append(np.unique(grams << 1 | marks, return_counts=True))
            if parts:
                found, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pd.DataFrame({"gram": found >> 1, "word": None, "learnt": n * (found & 1),
                                    "n": n})
            n = list(times.values())
            yield pd.DataFrame({"gram": None, "word": [w.decode("utf-8", "replace") for w in times],
                                "learnt": n, "n": n})

    learns = F.coalesce(learnt, F.lit(False)).alias("learns")
    return (documents.select(F.coalesce("text", F.lit("")).alias("text"), learns)
            .mapInPandas(count, "gram long, word string, learnt long, n long")
            .groupBy("gram", "word").agg(F.sum("learnt").alias("learnt"), F.sum("n").alias("n")))


def score_grams(counted: DataFrame) -> DataFrame:
    """Log10 probability of every gram of ``counted`` (gram, learnt, n): gram, n and log10.

    Contexts of up to one byte are shared by all branches; they have at most
    65,792 entries.
    """
    pairs = (counted.groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("gram"))
             .agg(F.sum("learnt").alias("learnt")).where("learnt > 0").toArrow())
    roots: list[Level] = []
    for n_bytes in (1, 2):
        roots = longer_contexts(roots, *count_endings(
            pairs["gram"].to_numpy(), pairs["learnt"].to_numpy(), n_bytes))

    def score(branches: pd.DataFrame) -> pd.DataFrame:
        grams, times = branches["gram"].to_numpy(), branches["learnt"].to_numpy()
        levels, known = roots, times > 0
        for n_bytes in range(3, ORDER + 2):
            levels = longer_contexts(levels, *count_endings(grams[known], times[known], n_bytes))
        return pd.DataFrame({"gram": grams, "n": branches["n"],
                             "log10": gram_log10(levels, grams)})

    branch = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    return (counted.groupBy(F.pmod(F.hash(branch), F.lit(BRANCH_GROUPS)))
            .applyInPandas(score, "gram long, n long, log10 double"))


def most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counted`` with the highest ``n``, at most ``limit``.

    Rows are taken by bands of similar counts, of which there are a few hundred.
    """
    band = F.floor(F.log2("n") * 8)
    sizes = counted.where("n > 0").groupBy(band.alias("band")).count()
    left, least = limit, None
    for row in sizes.orderBy(F.desc("band")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["band"]
    return counted.where(F.lit(False) if least is None else (F.col("n") > 0) & (band >= least))


def score_documents(documents: DataFrame, learnt: Column) -> DataFrame:
    """Score every text of ``documents`` under models learnt from the rows where ``learnt`` holds.

    Returns all columns of ``documents`` but text, and a struct ``likelihood`` in
    place of any column of that name: n_tokens (words and the end), n_known
    (tokens seen in training), train_tokens, base_score (log10 under the unigram
    model, with half a count added to every word and to one unknown word) and
    score (log10 under the byte model). A null text is scored as an empty one. A
    null condition does not hold.
    """
    spark = documents.sparkSession
    counted = materialize(count_corpus(documents, learnt))
    words = counted.where("word is not null and n > 0").select("word", "n")
    grams = materialize(score_grams(counted.where("gram is not null")))
    all_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = all_tokens + 0.5 * (distinct + 1)
    frequent = most_frequent(words, SHARED_WORDS).toArrow().to_pandas()
    shared_words = spark.sparkContext.broadcast(
        dict(zip(frequent["word"].str.encode("utf-8"), np.log10((frequent["n"] + 0.5) / room))))
    frequent = most_frequent(grams, SHARED_GRAMS).select("gram", "log10").toArrow()
    shared_grams = spark.sparkContext.broadcast(
        (frequent["gram"].to_numpy(), frequent["log10"].to_numpy()))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = shared_words.value
        places, log10 = pd.Index(shared_grams.value[0]), np.append(shared_grams.value[1], 0.0)
        for batch in batches:
            texts, rows = batch.tolist(), []
            for part in text_blocks(texts):
                words = [words_of(t) for t in texts[part]]
                grams, starts = byte_grams(words)
                place = places.get_indexer(grams)
                missing = np.flatnonzero(place < 0)
                scores = np.add.reduceat(log10[place], starts)
                others = np.split(grams[missing], np.searchsorted(missing, starts[1:]))
                for own, own_score, rare_grams in zip(words, scores, others):
                    own.append(b"")
                    found = [weight[w] for w in own if w in weight]
                    rare = [w.decode("utf-8", "replace") for w in own if w not in weight]
                    rows.append((len(own), len(found), sum(found), own_score, rare, rare_grams))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score",
                                              "rare_words", "rare_grams"])

    scored = F.pandas_udf(score, "n_tokens long, n_known long, base_score double, score double, "
                                 "rare_words array<string>, rare_grams array<long>")
    kept = [c for c in documents.columns if c not in ("text", "likelihood")]
    first = materialize(documents.select(
        F.struct(*kept).alias("document"), scored(F.coalesce("text", F.lit(""))).alias("s"),
        F.monotonically_increasing_id().alias("row")))
    n = F.coalesce("n", F.lit(0))
    rare_words = (
        first.select("row", F.explode("s.rare_words").alias("word")).join(words, "word", "left")
        .groupBy("row").agg(F.sum(F.log10((n + 0.5) / F.lit(room))).alias("words_score"),
                            F.count("n").alias("words_known")))
    rare_grams = (first.select("row", F.explode("s.rare_grams").alias("gram")).join(grams, "gram")
                  .groupBy("row").agg(F.sum("log10").alias("grams_score")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return first.join(rare_words, "row", "left").join(rare_grams, "row", "left").select(
        "document.*",
        F.struct("s.n_tokens", plus("s.n_known", "words_known").alias("n_known"),
                 F.lit(all_tokens).cast("bigint").alias("train_tokens"),
                 plus("s.base_score", "words_score").alias("base_score"),
                 plus("s.score", "grams_score").alias("score")).alias("likelihood"))
