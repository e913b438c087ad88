import numpy as np
import pytest
from pyspark.sql import functions as F

from caresift.llm.toxicity import fit, posterior_labels
from caresift.sources.tables import read_table


def test_held_out_texts(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.1", t) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs, labels.filter(~held))
    out = docs.join(labels.filter(held).na.drop(subset=["toxic"]), "doc_id").select(
        "toxic", (model.score(F.col("text")) >= 0.7).alias("rejected")).toPandas()
    assert out.rejected[out.toxic == 1].mean() > 0.88
    assert out.rejected[out.toxic == 0].mean() < 0.005


def test_label_model_counts_repeating_voters_once_and_doubts_wrong_labels():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.2
    vote = lambda hit, false: np.where(truth, rng.random(4000) < hit, rng.random(4000) < false).astype(float)
    good, noisy = [vote(0.8, 0.02), vote(0.7, 0.02), vote(0.75, 0.02)], vote(0.6, 0.3)
    given = np.where(rng.random(4000) < 0.05, ~truth, truth).astype(float)
    once = posterior_labels(np.column_stack([*good, noisy]), given)
    often = posterior_labels(np.column_stack([*good] + [noisy] * 6), given)
    assert np.abs(once - often).max() < 0.1
    changed, wrong = np.abs(often - given), given != truth
    assert changed[wrong].mean() > 5 * changed[~wrong].mean()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(None, 1), (2, None)]])
def test_odd_texts_and_missing_classes(spark, labels):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "you pathetic idiot loser", 3), (2, None, 3), (None, "", 3), (4, "é! " * 100_000, 3)],
                                 "doc_id int, text string, label int")
    model = fit(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
    scores = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
    assert scores[0] > 0.7 > max(scores[1:]) and scores[1] == scores[2]
