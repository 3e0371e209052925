"""The transducer counts as the tokenizer library does; odd texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm import corpus, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_texts(library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 20_000)
    monkeypatch.setattr(token_counts, "MAX_CHUNKS", 500)
    with open(MODEL, "rb") as file:
        transducer = token_counts.TokenTransducer(file.read())
    rng = random.Random(3)
    pieces = [library.id_to_piece(rng.randrange(32_000)) for _ in range(3000)]
    alphabets = ["ab ", " ", "the nation ", "aàé日本 \n", "0123 ", "<s>/[INST]", "▁ x", "😀\x00 ́a"]
    texts = ["", " ", "</s><unk><0x0A>", "a" * 5000, " " * 70, "=" * 100]
    texts += ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 40)))
              for _ in range(2000)]
    texts += ["".join(rng.choice(a) for _ in range(60)) for a in alphabets for _ in range(100)]
    texts += ["".join(rng.choices(pieces, k=5)) for _ in range(2000)]
    texts += ["".join(rng.choice("日本語中文字的一是不了人我在有") for _ in range(3000)), "né" * 4000]
    expected = [len(x) for x in library.encode(texts)]
    assert transducer.count(pa.array(texts)).tolist() == expected
    assert [transducer.count(pa.array([t]))[0] for t in texts] == expected
    assert max(map(len, transducer.chunks)) <= token_counts.BLOCK


def test_all_documents(spark, sf001, library):
    got = corpus.count_document_tokens(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for row in got.join(texts, "doc_id").collect():
        assert row["n_bytes"] == len((row["text"] or "").encode())
        assert row["n_tokens"] == len(library.encode(row["text"] or ""))
        assert row["over_limit"] == (row["n_tokens"] > 4096)


def test_null_and_no_rows(spark):
    df = spark.createDataFrame([(None,), ("",)], "text string")
    counts = df.select(token_counts.count_tokens(spark, MODEL, F.col("text")).alias("n"))
    assert [r["n"] for r in counts.collect()] == [0, 0]
    assert counts.where("n > 9").count() == 0
