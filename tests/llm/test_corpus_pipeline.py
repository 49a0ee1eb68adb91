"""The whole pipeline on stored tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_only_shrink(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").checkpoint()
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before
    assert corpus_pipeline.run(spark, sf001).count() == packed.count()


def test_one_row_stays_of_each_group_whatever_the_ids(spark, sf001):
    first, second, third = (" ".join(f"{name}{i}" for i in range(300)) for name in ("a", "b", "c"))
    rows = [(1, first), (1, first), (2, first + " end"), (None, second), (None, second), (2, third), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_copy(spark, docs, sf001).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (None, second), (2, third)], key=str)


def test_brief_benchmark_items_leave_documents_alone(spark, tmp_folder):
    item = "which of these five rivers flows through the most countries"
    spark.createDataFrame([(1, "true"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_folder}/brief/benchmark.parquet")
    docs = spark.createDataFrame([(1, "this is true"), (2, f"so {item} then"), (3, None)], "doc_id long, text string")
    kept = {brief: sorted(r["doc_id"] for r in corpus_pipeline.drop_benchmark_text(spark, docs, f"{tmp_folder}/brief", brief).collect()) for brief in (False, True)}
    assert kept == {False: [1, 3], True: [3]}


def test_odd_documents_pass_the_secrets_stage(spark, sf001):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(1, "token = abcdefgh12", "x"), (None, None, None), (2, "", "y")], "doc_id long, text string, secrets string")
    found = sorted(map(tuple, corpus_pipeline.redact_secrets(spark, docs, sf001).collect()), key=str)
    assert found == sorted([(1, "token = <secret>", "x"), (None, None, None), (2, "", "y")], key=str)
    assert corpus_pipeline.redact_secrets(spark, docs.limit(0), sf001).count() == 0
