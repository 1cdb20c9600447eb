"""The stages of the corpus pipeline on the small tables."""

import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_tables), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left, name
        left = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert last.count() == left
    assert corpus_pipeline.run(spark, small_tables).count() == left


def test_a_copy_with_a_few_changed_words_goes(spark, small_tables):
    """Texts made up for the test: the second shares 0.82 of the five-word n-grams, and 0.89 of the three-word ones."""
    words = [f"word{i}" for i in range(104)]
    changed = [*words[:50], "other", *words[51:75], "another", *words[76:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "something else")], "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, small_tables)
    assert {r.doc_id for r in kept.collect()} == {1, 3}
