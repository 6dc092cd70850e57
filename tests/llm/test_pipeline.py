"""The corpus pipeline from raw documents to packed sequences."""

import corpus_pipeline
from podium.llm.tables import read_documents


def test_stages_only_narrow_the_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_documents(spark, folder)
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        ids = kept
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids
