"""Quality counts against a plain count by their definitions; texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import quality


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    repeated = [i for i, line in enumerate(lines)
                if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated),
            len(inside))


def odd_texts() -> list[str]:
    rng = random.Random(5)
    texts = ["", " ", "\n\n", "a", "a a a a", "a b c a b c a b", "x y z\x1cw", "\x85é😀 #|"]
    for _ in range(200):
        texts.append("".join(rng.choice(["a", "b", "c d", " ", "\n", "\t", "é", "#"])
                             for _ in range(rng.randint(0, 60))))
    return texts


def test_counts_follow_their_definitions():
    none = quality.References(np.zeros((0, 7)), (), ())
    texts = odd_texts()
    found = quality.measure(texts, none)
    got = found[["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]]
    assert list(got.itertuples(index=False, name=None)) == [plain_counts(t) for t in texts]


def test_distance_bounds():
    same, other = np.array([0.5, 0.5, 0]), np.array([0, 0, 1.0])
    assert quality.distance(same, same) == 0
    assert quality.distance(same, other) == 1


def test_clean_text_stays_and_junk_goes(spark):
    rng = random.Random(1)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(
        rng.choice("aeioulnrst") for _ in range(6))
    clean = [" ".join(word() for _ in range(300)) for _ in range(60)]
    junk = [" ".join(f"{w.upper()}!!%%" for w in clean[0].split()), " | ".join(clean[1].split()),
            "again and again " * 200, "too short", None, ""]
    df = spark.createDataFrame([(t, "en", "x") for t in clean + junk],
                               "text string, lang string, kept string").repartition(2)
    references = quality.language_references(df)
    got = df.select("text", quality.judge_quality(spark, references, F.col("text")).alias("q"))
    kept = {r["text"]: r["q"]["kept"] for r in got.collect()}
    assert all(kept[t] for t in clean)
    assert not any(kept[t] for t in junk)


def test_shares_count_all_words(spark, monkeypatch):
    monkeypatch.setattr(quality, "_TRACKED_WORDS", 50)
    texts = [" ".join(["the"] * 10 + [f"w{i}x{j}" for j in range(30)]) for i in range(40)]
    df = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    for partitions in (1, 7):
        found = quality.language_references(df.repartition(partitions), common_words=1)
        assert found.words == ((b"the",),)
        assert np.allclose(found.word_shares[0], [0.25, 0.75])
        assert found.char_shares.shape == (1, 7)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    references = quality.language_references(empty)
    assert references.words == ()
    assert empty.select(quality.judge_quality(spark, references, F.col("text"))).count() == 0
