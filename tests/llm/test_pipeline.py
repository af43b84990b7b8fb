"""The document pipeline on a small table with planted copies and odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_good_documents(spark, sf001):
    docs = corpus_pipeline.jobs.documents(spark, sf001)
    odd = docs.limit(1).selectExpr(*(f"CAST(NULL AS {t}) AS {c}" for c, t in docs.dtypes))
    docs = docs.union(docs.where("doc_id % 10 = 1")).union(odd)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, sf001), name)
        assert docs.columns == corpus_pipeline.jobs.documents(spark, sf001).columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    assert docs.count() == docs.select("doc_id").distinct().count()  # no copy of a row is left
    assert sizes[-1] > sizes[0] // 2
    packed = corpus_pipeline.pack(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_stages_with_odd_rows_long_texts_and_empty_tables(spark, sf001, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        docs = corpus_pipeline.materialise(docs.withColumn("text.raw", docs["text"]), "odd")
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, sf001)
            if name != "best_fit_packing":
                assert found.columns == docs.columns
            assert (found.count() == 0) == docs.isEmpty()
    odd = corpus_pipeline.materialise(odd_docs, "odd")
    # Equal rows and texts without words are copies; the smallest id stays.
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.drop_near_duplicates(spark, odd, sf001).collect()) == [0, 1, 2, 5, 6, 7, 7]
    assert corpus_pipeline.keep_good_text(spark, odd, sf001).where("doc_id IN (2, 3, 4)").isEmpty()
    assert corpus_pipeline.drop_toxic(spark, odd, sf001).count() == odd.count()
