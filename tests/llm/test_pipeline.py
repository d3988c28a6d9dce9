"""The whole pipeline over a small made corpus."""

import corpus_pipeline

from .conftest import prose


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, documents, tmp_path):
    clean = [prose(i, 80) for i in range(200)]
    junk = [prose(1000 + i, 60).upper().replace(" ", "!! ") for i in range(60)]
    item = prose(5000, 20)
    docs = documents([*clean, *junk, clean[0], clean[1], f"{prose(6000, 50)} {item} {prose(6001, 50)}", None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i <= 200), 0) for i in range(1, 261)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path))
        assert stage.columns == docs.columns, name
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert set(range(1, 201)) <= left <= {*range(1, 201), 264}


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark, documents):
    one, two, three = (prose(i, 80) for i in (1, 2, 3))
    rows = [(7, one), (7, one), (7, two), (None, one), (None, three), (None, three), (9, two), (3, two)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], documents([one]).schema)
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str) == sorted([(7, one), (3, two), (None, three)], key=str)
