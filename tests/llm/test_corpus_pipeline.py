import corpus_pipeline


def test_stages_keep_columns_and_clean_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    source = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == source.columns and kept.dtypes == source.dtypes, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    mixed = corpus_pipeline.training_mix(spark, docs, tables)
    assert mixed.where("taken <= 0 or taken > 3 * size").count() == 0 < mixed.count()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text, 1), (5, text, 2), (5, text, 2), (7, text + " end", 3), (2, "another text with its own words in it", 4), (8, "yet a third one", 5), (8, "yet a third one", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 8] and kept.columns == docs.columns


def test_different_texts_without_an_id_or_under_one_id_stay(spark):
    text = lambda i: " ".join(f"word{i}x{k}" for k in range(100))
    rows = [(None, text(i)) for i in range(20)] + [(None, text(0)), (1, text(1)), (4, text(30)), (4, text(31)), (4, text(31))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [(None, text(i)) for i in range(20) if i != 1] + [(1, text(1)), (4, text(30)), (4, text(31))]
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in spark.createDataFrame(expected, kept.schema).collect())


def test_repeated_passages_within_a_line_go(spark):
    text = lambda name, n: " ".join(f"{name}{k * k % 977}" for k in range(n))
    rows = [(i, f"{text(f'own{i}x', 50)} {text('shared', 200)} {text(f'end{i}x', 50)}") for i in range(2)]
    kept = corpus_pipeline.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in kept.collect()} == {0: rows[0][1], 1: f"{text('own1x', 50)} {text('end1x', 50)}"}


def test_leaks_go_by_id_and_text(spark, tmp_path):
    item = "which river runs through the old town of the seven bridges. the answer is the river elbe in spring."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = " ".join(f"own{i}" for i in range(60))
    rows = [(1, clean), (1, f"{clean} {item}"), (None, item), (None, clean), (2, None)]
    kept = corpus_pipeline.without_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_stages_on_odd_rows(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, "an item of a benchmark that nobody holds")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, str(tmp_path)).count() <= docs.count()
