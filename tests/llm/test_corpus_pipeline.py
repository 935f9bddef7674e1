"""Every stage's decision takes effect, and clean documents stay."""

import corpus_pipeline


def test_stages_on_stored_documents(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    lost = {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(n))
        stage(spark, docs, tables).write.parquet(path)
        previous, docs = docs, spark.read.parquet(path)
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        lost[name], before = before - after, after
        assert docs.count() == len(after) and (n == 4 or docs.columns == columns)
    marked = {i for i, toxic in labels.items() if toxic}
    clean = {i for i, toxic in labels.items() if toxic == 0}
    assert len(marked & lost["toxicity"]) > 0.7 * len(marked) and len(clean & lost["toxicity"]) < 0.02 * len(clean)
    assert lost["near duplicates"] and lost["benchmark decontamination"]
    assert not lost["source mixing"] and not lost["token files"]
    mixed = [r.doc_id for r in previous.select("doc_id", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index").collect()]
    assert [r.doc_id for r in docs.orderBy("start").collect()] == mixed != sorted(mixed)


def test_odd_rows(spark, tmp_path, data_root):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "Some words here.", None, None, None), (3, "Some words here.", "en", "a", 1), (2, "Some words here.", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, data in ("odd", rows), ("none", []):
        folder = tmp_path / name
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/documents.parquet")
        for table in "labels", "benchmark":
            spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        got = corpus_pipeline.run(spark, str(folder)).collect()
        assert sorted(r.doc_id for r in got if r.doc_id) == ([1, 2] if data else []) and len(got) == (3 if data else 0)


def test_near_copies_from_a_similarity_of_four_fifths_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; a changed word spoils five, so the copies share 90 of 110 and 85 of 115
    texts = [words, ["x" if i in (30, 60) else w for i, w in enumerate(words)], ["y" if i in (20, 50, 80) else w for i, w in enumerate(words)]]
    docs = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_documents_without_an_id_go_if_they_hold_an_item(spark, data_root):
    tables = f"{data_root}/sf0.001"
    item = spark.read.parquet(f"{tables}/benchmark.parquet").first().text
    docs = spark.createDataFrame([(None, f"Before. {item} After."), (None, "Clean."), (1, item), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, tables).collect()} == {(None, "Clean."), (2, None)}


def test_shared_ids_and_columns_named_like_helpers(spark):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(1, words, "a"), (2, "Only here.", "a"), (2, words, "b"), (None, words, "b"), (None, "No id.", "b"), (3, "Only here.", "b"), (3, "Only here.", "b")]
    schema = "doc_id long, text string, source string, _text string, offset string, _size string, row string, key string, slot string"
    docs = spark.createDataFrame([(*row, *(f"{i}{name}" for name in "tosrkl")) for i, row in enumerate(rows)], schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    # One copy of each text stays, and no other text goes with a copy that shares its id.
    assert sorted(r.text for r in kept) == ["No id.", "Only here.", words]
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in kept} <= given
    mixed = corpus_pipeline.order_by_mix(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == given


def test_leaks_keep_columns_named_like_helpers(spark, data_root):
    docs = spark.createDataFrame([(1, "Clean.", "mine", "k")], "doc_id long, text string, _text string, key string")
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, f"{data_root}/sf0.001").collect() == docs.collect()
