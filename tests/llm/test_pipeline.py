import corpus_pipeline
from caresift.sources.tables import read_table


def test_every_stage_takes_effect_and_keeps_the_columns(spark, small):
    docs = read_table(spark, small, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, small))
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        counts.append(after.count())
        docs = after
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] // 2
    assert docs.filter("text RLIKE '(?i)token = .?[0-9a-f]{24}'").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_odd_rows(spark, small):
    # Made-up rows: nulls, repeats, a column of another name.
    rows = [(None, None, None, None, None)] * 2 + [(1, "", "en", "a", 0), (2, "same text of six words here", "en", "a", 27)]
    rows += [(2, "same text of six words here", "en", "a", 27), (3, "Same text of six  words here", "de", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small))
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 2]
    assert corpus_pipeline.pack_sequences(spark, docs, small).count() == 3
