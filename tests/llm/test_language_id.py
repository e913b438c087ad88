import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from caresift.llm.language_id import draw, fit, forward, found_pieces, char_matrix, pieces_of, shares
from caresift.sources.tables import read_table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_all_segmentations(vocabulary):
    pieces = pieces_of(vocabulary)
    table = np.random.default_rng(1).random((pieces.count, 2)) / 50
    word = "thering"
    found = found_pieces(char_matrix([word])[0], pieces)
    total = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        bounds = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        numbers = [found[b - a - 1][0, a] for a, b in zip(bounds, bounds[1:])]
        if all(n or b - a == 1 for n, a, b in zip(numbers, bounds, bounds[1:])):
            total += np.prod(table[numbers], axis=0)
    assert np.allclose(forward(found, table, len(word))[-1, 0], total)


def test_held_out_accuracy(spark, medium, vocabulary):
    docs = read_table(spark, medium, "documents").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit(docs.filter("NOT held"), vocabulary)
    out = docs.filter("held AND text IS NOT NULL").select("lang", model.classify(F.col("text")).alias("p")).select("lang", "p.*").toPandas()
    assert (out.lang == out.language).mean() > 0.97
    assert out.score.between(0, 1).all()


def test_rare_languages_are_learnt(spark, vocabulary):
    texts = {"en": "the house is on the hill", "de": "das Haus steht auf dem Berg", "fi": "talo on kukkulalla metsän takana"}
    rows = [(i, "fi" if i in (298, 610) else "de" if i % 3 else "en") for i in range(1000)]
    docs = spark.createDataFrame([(i, lang, texts[lang]) for i, lang in rows], "doc_id int, lang string, text string")
    model = fit(docs, vocabulary, sample=20)
    assert model.languages == ["de", "en", "fi"]
    assert [r[0] for r in model.predict([texts["fi"], texts["de"]])] == ["fi", "de"]


def test_drawing_keeps_each_share(spark):
    assert shares({"a": 2, "b": 500, "c": 900}, 20) == {"a": 2, "b": 9, "c": 9}
    assert shares({"a": 5, "b": 5, "c": 5}, 2) == {"a": 1, "b": 1, "c": 1}
    rows = [("abc"[(i % 100 > 0) + (i % 3 > 0)], str(i), (i * 2654435761) % 2**32) for i in range(1500)]
    drawn = draw(spark.createDataFrame(rows, "lang string, text string, _order bigint"), 60).collect()
    want = {k: sorted(r[2] for r in rows if r[0] == k) for k in "abc"}
    sizes = shares({k: len(v) for k, v in want.items()}, 60)
    assert {k: sorted(r[2] for r in drawn if r[0] == k) for k in "abc"} == {k: v[:sizes[k]] for k, v in want.items()}


def test_odd_texts_and_empty_training(spark, small, vocabulary):
    texts = spark.createDataFrame([(None,), ("",), ("123 !?",), ("—— ½ ² ①",), ("x" * 300_000,), ("日本",), ("The",)], "text string")
    model = fit(read_table(spark, small, "documents"), vocabulary, rounds=1)
    out = [tuple(r[0]) for r in texts.select(model.classify(F.col("text"))).collect()]
    assert out[:4] == [("und", 0.0)] * 4 and all(r[0] != "und" for r in out[4:])
    nothing = fit(spark.createDataFrame([], "doc_id int, lang string, text string"), vocabulary)
    assert {r[0].language for r in texts.select(nothing.classify(F.col("text"))).collect()} == {"und"}
