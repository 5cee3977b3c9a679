"""The filtering stages on small tables with missing, empty and repeated rows and a column name that a stage uses itself."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, row_key string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven old wizards mix potions"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", "own") for i, t in texts], SCHEMA)


def _kept(stage, spark, docs, root=""):
    out = stage(spark, docs, root)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r.row_key == "own" for r in rows)
    return sorted(r.doc_id for r in rows)


def test_one_document_of_each_group_of_copies_stays(spark):
    other = "prices of used vans rose again in spring as fewer lots reached the northern auctions"
    docs = _docs(spark, [(1, PASSAGE), (2, PASSAGE.upper()), (3, other), (3, other), (4, None), (5, "")])
    assert _kept(corpus_pipeline.without_near_duplicates, spark, docs) == [1, 3, 4]
    assert _kept(corpus_pipeline.without_near_duplicates, spark, docs.limit(0)) == []


def test_only_contaminated_documents_go(spark, tmp_path):
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, [(1, "Before. " + PASSAGE + " After."), (2, "nothing of the kind"), (2, "nothing of the kind"), (3, None), (4, "")])
    assert _kept(corpus_pipeline.without_benchmark, spark, docs, str(tmp_path)) == [2, 2, 3, 4]
    assert _kept(corpus_pipeline.without_benchmark, spark, docs.limit(0), str(tmp_path)) == []
