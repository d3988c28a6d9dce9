"""Quality and toxicity models: held-out accuracy on made texts, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from occspark.llm import quality, toxicity

from .conftest import prose


@pytest.fixture(scope="module")
def judged(spark, documents):
    # The insults are made up for the test; their stems return in other forms.
    texts, labels = [], []
    for i in range(600):
        text, good, toxic = prose(i, 40 + i % 60), i % 4 != 0, i % 5 == 0
        if not good:
            text = text.upper().replace(" ", "!! ")
        if toxic:
            words = text.split(" ")
            for k in range(2 + i % 9):
                words.insert(7 * k % len(words), ["grumpf", "blortig", "snurkel"][k % 3] + ["", "en", "ish", "or"][i % 4])
            text = " ".join(words)
        texts.append(text)
        labels.append((i + 1, int(good), int(toxic)))
    return documents(texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_is_right_on_held_out_documents(judged):
    docs, labels = judged
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).join(labels, "doc_id").where(quality.held_out(F.col("doc_id")))
    rows = scored.select("predicted", "quality", "score").collect()
    assert len(rows) > 80
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_pairs_of_features_are_learnt():
    random = np.random.default_rng(0)
    x = random.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.9


def test_severity_tells_toxic_documents_and_grows_with_insults(judged):
    docs, labels = judged
    trained = toxicity.train_toxicity(docs.where("doc_id <= 450"), labels)
    rows = toxicity.score_toxicity(docs.where("doc_id > 450"), trained).join(labels.withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.mean([r["toxic"] == bool(r["label"]) for r in rows]) > 0.97
    toxic = sorted((r["text"].count("grumpf") + r["text"].count("blortig") + r["text"].count("snurkel"), r["severity"]) for r in rows if r["label"])
    assert np.mean([s for n, s in toxic if n >= 8]) > np.mean([s for n, s in toxic if n <= 3])


def test_telling_terms_do_not_depend_on_how_rows_are_batched(spark):
    # The insult is made up for the test; the other words stand in toxic and clean documents alike.
    rows = [(f"{prose(i % 7, 20)} common{' blortig' if i % 10 == 0 else ''}", int(i % 10 == 0)) for i in range(200)]
    sample, setting = spark.createDataFrame(rows, "text string, toxic int").coalesce(1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, found = spark.conf.get(setting), []
    try:
        for size in (1, 1000):
            spark.conf.set(setting, size)
            found.append(toxicity._telling_terms(sample, 20, 200, 2048).tolist())
    finally:
        spark.conf.set(setting, before)
    assert found[0] == found[1]
    assert len(found[0]) == 4  # the insult and its three beginnings


def test_thresholds_stay_in_order():
    random = np.random.default_rng(1)
    doc, term = np.repeat(np.arange(500), 2), random.integers(0, 6, 1000)
    grade = np.minimum(np.bincount(doc, term >= 3, 500).astype(int), 2)
    weights, thresholds = toxicity.fit_cumulative(doc, term, grade, 6)
    assert (np.diff(thresholds) > 0).all()
    assert weights[3:].min() > weights[:3].max()


def test_odd_and_missing_rows(judged, odd_documents, no_documents):
    docs, labels = judged
    for score, train in ((quality.score_quality, quality.train_quality), (toxicity.score_toxicity, toxicity.train_toxicity)):
        assert score(odd_documents, train(docs, labels)).count() == odd_documents.count()
        untrained = train(no_documents, labels.limit(0))
        assert score(no_documents, untrained).count() == 0
        assert len(score(docs, untrained).drop(*docs.columns).distinct().collect()) == 1
