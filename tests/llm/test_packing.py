"""Packed pieces rebuild each document's ids exactly; odd texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import packing

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(MODEL)


def test_ids_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(packing, "MAX_KNOWN", 300)
    with open(MODEL, encoding="utf-8") as file:
        own = packing.WordTokenizer(file.read())
    rng = random.Random(1)
    signs = ["a", "B", ".", ",", "ÿ", "×", "'s", "'", "é", "É", "İ", "ß", "Σ", "ς", " ", "\n", "\t", "\r\n", "\x1c", "\xa0",
             "\x85", "1", "²", "½", "!", "<|endoftext|>", "<|", "日本", "é", "́", "ﬁ", "😀",
             "the", "n't", "_", "-", "\xad", "ǅ", "\x00", "​", " ", "K"]
    texts = ["", " ", *signs, *("".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(4000))]
    expected = [library.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    assert [ids.tolist() for ids in own.encode(texts)] == expected
    assert [ids.tolist() for text in texts for ids in own.encode([text])] == expected


def test_pieces_rebuild_documents(spark, library):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(3))
    texts = [" ".join(word() for _ in range(rng.choice([3, 300, 2500]))) for _ in range(40)]
    texts += [None, "", "word " * 40_000, texts[0], "x " * 2047]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)
    pieces = packing.pack_documents(df, MODEL).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["tokens"]) == 4 * p["length"] > 0
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    assert set(documents) == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        own = sorted(documents[doc_id], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0


def test_neighbours_share_terms():
    near = [np.array([10, 11, 12, i]) for i in range(100, 104)]
    far = [np.array([20 + i, 30 + i, 40 + i, 1]) for i in range(8)]
    index = packing.LexicalIndex([near[0], *far, *near[1:]])
    unused = np.ones(12, dtype=bool)
    unused[[0, 10]] = False
    assert sorted(index.neighbours(0, unused)) == [9, 11]


def test_scores_equal_a_full_search():
    """BM25 term by term, over documents with common, rare and repeated terms."""
    rng = np.random.default_rng(6)
    documents = [rng.zipf(1.3, rng.integers(1, 200)).clip(max=900) for _ in range(150)]
    index = packing.LexicalIndex(documents)
    n, mean = len(documents), np.mean([len(d) for d in documents])
    holders = [set(d.tolist()) for d in documents]
    spread = lambda t: sum(t in h for h in holders)
    for seed in (0, 7, 149):
        want = np.zeros(n)
        for term in holders[seed]:
            rarity = np.log1p((n - spread(term) + 0.5) / (spread(term) + 0.5))
            for i, d in enumerate(documents):
                times = (d == term).sum()
                norm = packing.K1 * (1 - packing.B + packing.B * len(d) / mean)
                want[i] += rarity * times * (packing.K1 + 1) / (times + norm)
        np.testing.assert_allclose(index.scores(seed), want, rtol=1e-5)
        best = index.neighbours(seed, np.ones(n, dtype=bool))
        assert sorted(best) == np.flatnonzero(want).tolist()
        assert np.all(np.diff(want[best]) <= 1e-4)
        assert index.neighbours(seed, np.ones(n, dtype=bool), most=9) == best[:9]


def test_a_window_takes_all_related_documents_first():
    related = [np.array([5, 10 + i]) for i in range(8)]
    documents = [related[0], *(np.array([50 + i, 90 + i]) for i in range(8)), *related[1:]]
    index = packing.LexicalIndex(documents)
    pieces = list(packing.pack_shard([2] * 16, index.neighbours, window=16))
    assert {p[0] for p in pieces if p[3] == 0} == {0, *range(9, 16)}


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(df, MODEL).count() == 0
