import corpus_pipeline

from tests.llm.test_duplicates import _words
import random


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    # Made-up documents: copies, a benchmark leak, personal data and texts without letters.
    rng = random.Random(6)
    clean = {i: " ".join(_words(rng, 60)) for i in range(1, 6)}
    item = " ".join(_words(rng, 30))
    rows = [(i, t, "en") for i, t in clean.items()]
    rows += [(11, clean[1] + " more", "en"), (12, f"{clean[2][:50]} {item}", None), (13, "call +1 (555) 010-9999 or a@b.example.com", None)]
    rows += [(14, None, "en"), (15, "", None), (16, "123 456", "en"), (None, "text without id", None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, id string"
    spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x") for i, t, lang in rows], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 13, None}
    assert got[13]["text"] == "call <phone> or <email>" and got[13]["n_chars"] == 23
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in got.values())


def test_no_documents(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([], columns)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0
