import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents

ENGLISH = "the cat sat on the mat and looked at the other cat that was in the garden "


def texts():
    words = ENGLISH.split()
    different = [" ".join(words[i:] + words[:i] + [f"number{i}"] * (i + 2)) for i in range(12)]
    return different + [different[0], different[0] + " ", *ODD_TEXTS]


def test_each_stage_keeps_columns_and_handles_empty_tables(spark):
    docs = documents(spark, texts())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").schema.names == docs.schema.names
        assert stage(spark, docs.limit(0), "").collect() == []


def test_run_drops_copies_and_encodes_the_rest(spark, scratch):
    documents(spark, texts()).write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)
    assert not kept & {12, 0}  # of equal texts the longest stays
    assert kept & set(range(1, 14))
    assert not kept & {i for i, t in enumerate(texts()) if not any(c.isalpha() for c in t or "")}


def test_documents_without_any_lang_are_kept(spark):
    docs = documents(spark, texts(), langs=[None] * len(texts()))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, t in enumerate(texts()) if any(c.isalpha() for c in t or "")}


def test_repeated_rows_stay_once(spark):
    docs = documents(spark, ["one text", "one text", "another", "a third"])
    other = docs.where("doc_id = 2").selectExpr("cast(1 as long) as doc_id", "text || ' two' as text", "lang", "source", "n_chars")
    repeated = docs.unionAll(docs).unionAll(docs.where("doc_id = 3")).unionAll(other)
    kept = corpus_pipeline.drop_exact_copies(spark, repeated, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, "one text"), (1, "another two"), (2, "another"), (3, "a third")]
