"""Language identification on small texts made up for the tests, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import corpus, language

ROWS = [("the cat and the dog with thin things", "en"), ("this is the other thing", "en"),
        ("der Hund und die Katze", "de"), ("ich und der Baum, nicht die Frau", "de"),
        (None, "en"), ("no label", None)]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_languages(spark.createDataFrame(ROWS, "text string, lang string"))


def test_odd_texts_have_a_defined_result(spark, model):
    texts = ["the thing", "und nicht die", None, "", "12 %% \n", "the " * 700_000, "ß", "퟿😀"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, score string").repartition(1)
    got = df.select("doc_id", language.predict_language(spark, model, F.col("text")).alias("p")) \
        .orderBy("doc_id").select("p.*").collect()
    assert [r["lang"] for r in got][:6] == ["en", "de", "und", "und", "und", "en"]
    assert [r["score"] for r in got][2:5] == [0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_a_prediction_does_not_depend_on_its_neighbours(model):
    texts = ["the", "der Hund", "x", "", "ich"]
    together = language.score_texts(texts, model)
    alone = [language.score_texts([t], model) for t in texts]
    assert [a[0][0] for a in alone] == together[0].tolist()
    np.testing.assert_allclose([a[1][0] for a in alone], together[1])


def test_no_labels(spark):
    rows = spark.createDataFrame([(None, "en"), ("some text", None)], "text string, lang string")
    model = language.fit_languages(rows)
    found = rows.select(language.predict_language(spark, model, F.col("text")).alias("p"))
    assert {r["lang"] for r in found.select("p.*").collect()} == {"und"}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus.identify_languages(spark, str(tmp_path)).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = corpus.identify_languages(spark, sf001).join(labels, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
