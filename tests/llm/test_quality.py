"""Quality scores: the calibrated curve, odd rows and accuracy on held-out labels."""

import numpy as np

from visitflow.llm import quality


def test_scores_order_held_out_documents_by_label(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.document_quality(spark, sf001)
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    found = rows.where("held_out").join(labels, "doc_id").where("quality IS NOT NULL").toPandas()
    good, bad = found[found.quality == 1].score.to_numpy(), found[found.quality == 0].score.to_numpy()
    assert len(bad) > 3 and np.mean(good[:, None] > bad) > 0.95
    assert ((found.score >= 0.3) == found.predicted).all() and found.score.between(0, 1).all()


def test_curve_gives_the_share_of_good_rows():
    rng = np.random.default_rng(0)
    x = rng.normal(size=4000)
    good = rng.random(4000) < 1 / (1 + np.exp(-(2 * x + 1)))
    model = quality.CompressionClassifier(b"", b"")
    model.fit_curve(x, good.astype(float))
    assert abs(model.slope - 2) < 0.25 and abs(model.offset - 1) < 0.2


def test_odd_rows_get_a_score(spark):
    schema = "doc_id long, text string, good string, score string"
    plain, loud = "a quiet line of plain words ", "BUY!! NOW!! "
    kinds = [(plain * 30, "true"), (loud * 30, "false"), (plain * 7, None), (None, "true"), ("", "true")]
    rows = [(i, t, k, "x") for i, (t, k) in enumerate(kinds * 40)]
    rows += [(None, plain, "true", "x"), (7, None, "false", "x"), (7, "é" * 300_000, None, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, schema)
    model = quality.fit_quality_model(docs, docs)
    found = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found)
    assert model.scores([plain * 9])[0] > 0.5 > model.scores([loud * 9])[0]
    none = docs.where("false")
    assert quality.fit_quality_model(docs, none).scores([plain, None]).tolist() == [0.5, 0.5]
    assert quality.fit_quality_model(none, docs).scores([plain]).tolist() == [0.5]
    assert quality.score_quality(none, model).count() == 0
    assert quality.fit_quality_model(docs, docs.where("good = 'true'")).scores([""])[0] > 0.9
