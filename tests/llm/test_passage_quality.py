import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscope.llm import passage_quality as q


def test_slopes_match_small_steps():
    rng = np.random.default_rng(0)
    features, passages, labels = rng.normal(size=(12, 5)), np.array([3, 1, 6, 2]), np.array([1, 0, 1, 0])
    model = object.__new__(q.AttentionModel)
    model.mean, model.scale = 0, 1
    model.p = {"code": rng.normal(size=(5, 4)), "value": rng.normal(size=(4, 3)), "gate": rng.normal(size=(4, 3)),
               "attend": rng.normal(size=3), "score": rng.normal(size=4), "base": rng.normal(size=1)}

    def loss():
        p = model._forward(features, passages)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model._slopes(features, passages, labels).items():
        for place in np.ndindex(slope.shape):
            kept = model.p[name][place]
            model.p[name][place] = kept + 1e-5
            above = loss()
            model.p[name][place] = kept - 1e-5
            assert slope[place] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
            model.p[name][place] = kept


def test_features_don_t_depend_on_neighbours():
    texts = ["", "  lead", "a b c " * 50, "É 12 $$", None, "x" * 70_000, "\n"]
    together, passages = q.passage_features(pa.array(texts))
    alone = [q.passage_features(pa.array([t], pa.string()))[0] for t in texts]
    assert passages.tolist() == [len(x) for x in alone] and np.allclose(together, np.concatenate(alone))


def test_held_out_accuracy(spark, sf_dir):
    rows = q.document_scores(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == k] for k in (1, 0))
    assert np.mean(np.subtract.outer(good, bad) > 0) > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "word " * 90_000, "x"), (4, "fine text", "x")],
                                 "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, None), (4, 1), (None, 1), (99, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = q.train_quality_model(docs, known)
        scores = [r[0] for r in docs.select(q.quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 5 and all(0 <= x <= 1 for x in scores)
