import os

import corpus_pipeline


def test_pipeline_on_stored_and_odd_tables(spark, data_root):
    for folder in (os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")):
        if not os.path.isdir(folder):
            continue
        documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        mixed = corpus_pipeline.run(spark, folder)
        assert mixed.columns == [*documents.columns, "rate"]
        rows = mixed.collect()
        assert 0.5 * documents.count() < len(rows) < documents.count()
        assert all(r.rate > 0 and r.n_chars == len(r.text) for r in rows)


def test_stages_on_an_empty_table(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0


def test_one_row_of_each_class_stays(spark, small):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, a), (2, c), (3, b), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, a), (2, c), (3, b), (4, None), (None, "")} and left.count() == 5
