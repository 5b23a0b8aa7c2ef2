"""Stages of the corpus preparation on documents with missing and repeated ids."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"
PASSAGE = " ".join(f"w{i}" for i in range(40))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    rows = [(None, PASSAGE), (None, PASSAGE), (5, PASSAGE), (3, PASSAGE), (3, PASSAGE), (3, "another text altogether"), (None, "and one more")]
    kept = corpus_pipeline.distinct_documents(spark, _documents(spark, rows), "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [("and one more", None), ("another text altogether", 3), (PASSAGE, 3)]


def test_benchmark_texts_without_an_id_go(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, PASSAGE), (3, PASSAGE), (3, "another text altogether"), (None, "and one more")]
    kept = corpus_pipeline.unseen_documents(spark, _documents(spark, rows), scratch).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [("and one more", None), ("another text altogether", 3)]


def test_personal_data_goes_from_every_row(spark):
    # The address is made up for the test.
    rows = [(None, "to a.b@mail.example"), (3, "to a.b@mail.example"), (3, "to a.b@mail.example"), (3, "to nobody")]
    clean = corpus_pipeline.private_documents(spark, _documents(spark, rows), "").collect()
    assert sorted(r["text"] for r in clean) == ["to [email]"] * 3 + ["to nobody"]


def test_any_column_names_pass(spark, scratch):
    # Made-up documents whose other columns have names that the stages might use themselves.
    schema = "doc_id long, text string, n_chars long, digest long, _base string, _text string, _row int, score double"
    docs = spark.createDataFrame([(i, f"{PASSAGE} {i} {'a.b@mail.example' * (i == 1)}", 9, i, "b", "t", i, 0.5) for i in range(3)] + [(None, None, None, None, None, None, None, None)], schema)
    spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        rest = [c for c in docs.columns if c not in ("text", "n_chars")]
        assert {tuple(r) for r in kept.select(rest).collect()} <= {tuple(r) for r in docs.select(rest).collect()}, name
        assert kept.count() >= (2 if name == "near_duplicates" else 4), name
