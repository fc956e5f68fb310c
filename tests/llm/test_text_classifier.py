"""Quality scores: accuracy on texts left out of training, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from dimtrail.llm.jobs import quality_scores
from dimtrail.llm.text_classifier import rated, support_vectors

SCHEMA = "doc_id long, text string, score string, good int, labelled int"


def test_accuracy_on_texts_not_learned(spark, sf01):
    found = quality_scores(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality IS NOT NULL")
    right, rows = (found.where("held_out").join(labels, "doc_id")
                   .agg(F.count_if(F.expr("predicted = quality")), F.count("*")).first())
    assert rows > 50 and right / rows > 0.97
    assert found.where("score IS NULL OR score < 0 OR score > 1").isEmpty()


def test_odd_rows(spark):
    # Made up for the test: good texts are words, the others signs.
    texts = [(i, "plain words of text " * 9 if i % 2 else "$$ ## !! " * 9, "", 0, 0) for i in range(60)]
    texts += [(60, None, "", 0, 0), (61, "", "", 0, 0), (62, "x", "", 0, 0), (1, texts[1][1], "", 0, 0),
              (None, "$$ ## " * 200_000, "", 0, 0)]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(3)
    labels = docs.where("doc_id < 60").select("doc_id", F.expr("doc_id % 2 = 1"))
    got = rated(docs, labels).collect()
    assert len(got) == len(texts)
    scores = {r["doc_id"]: r["score"] for r in got}
    assert min(scores[i] for i in range(1, 60, 2)) > 0.8 > 0.2 > max(scores[i] for i in range(0, 60, 2))
    assert scores[None] < 0.2 and 0 <= scores[60] == scores[61] <= 1
    assert rated(docs.limit(0), labels).collect() == []
    assert {r["score"] for r in rated(docs, labels.limit(0)).collect()} == {0.5}


def test_support_vectors_separate_and_keep_their_margin():
    rng = np.random.default_rng(2)
    ratio = np.ones(1 << 17)
    rows = [np.unique(rng.integers(0, 40, 9)) + (0 if i % 3 else 30) for i in range(200)]
    good = np.arange(200) % 3 > 0
    weight, bias = support_vectors(rows, good, ratio)
    margins = np.array([weight[r].sum() / np.sqrt(len(r)) + bias for r in rows])
    assert np.mean((margins > 0) == good) > 0.9
