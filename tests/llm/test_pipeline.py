"""Each stage of the corpus pipeline takes effect; the documents are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(
        rng.choice("aeioulnrst") for _ in range(6))
    line = lambda n=40: " ".join(word() for _ in range(n))
    clean = ["\n".join(line() for _ in range(5)) for _ in range(40)]
    passage = "\n".join(line() for _ in range(3))
    item = line(15)
    texts = {i: t for i, t in enumerate(clean)}
    texts |= {100: "tiny", 101: None, 102: "### ".join(clean[0].split()),
              110: f"{line()}\n{passage}", 111: f"{line(60)}\n{passage}",
              120: line(300), 130: f"{line()} {item} {line()}"}
    texts[121] = texts[120].replace(" ", " new ", 1)
    texts[122] = clean[1]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path, texts


def test_stages(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"] for r in docs.collect()}
        docs = corpus_pipeline.materialize(stage(spark, docs, path))
        assert docs.schema.simpleString() == spark.read.parquet(
            f"{path}/documents.parquet").schema.simpleString()
        gone.append(before - {r["doc_id"] for r in docs.collect()})
    assert gone == [{100, 101, 102}, {122}, {121}, {130}]
    left = {r["doc_id"]: r for r in docs.collect()}
    assert left[110]["text"] == texts[110]
    assert left[111]["text"] == texts[111].split("\n")[0]
    assert left[111]["n_chars"] == len(left[111]["text"])
    packed = corpus_pipeline.run(spark, path)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_copy_with_one_changed_word_leaves_no_fragment(spark):
    rng = random.Random(4)
    lines = [" ".join(str(rng.randrange(10**6)) for _ in range(12)) for _ in range(30)]
    changed = [*lines[:14], f"new {lines[14]}", *lines[15:]]
    docs = spark.createDataFrame(
        [(i, "\n".join(t), "en", "web", 1) for i, t in enumerate([lines, changed])], SCHEMA)
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert [r["doc_id"] for r in left] == [0]
