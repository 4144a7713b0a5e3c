"""The stages keep the documents' columns, and the sequences hold only kept documents."""

from corpus_pipeline import STAGES, run
from ledgerlake.llm.stored import stored


def test_stages_hand_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        ids = kept
    packed = run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
    assert packed.agg({"sequence_tokens": "max"}).first()[0] <= 2048
