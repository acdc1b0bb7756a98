"""The pipeline's stages in sequence, over a small stored corpus."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_take_effect_in_sequence(spark, documents, tmp_path):
    # Made-up toxic texts hold the word "scum". Documents 400 to 419 copy the first twenty, some with a word added.
    rows = [(i, prose(i, 40) + (" scum " + prose(-i, 5) if i % 4 == 0 else "")) for i in range(400)]
    rows += [(400 + i, rows[i][1] + (" more" if i % 2 else "")) for i in range(20)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # All documents are of one source, whose target is its own size, so mixing keeps them all.
    assert {p.doc_id for p in pieces} == {i for i in range(400) if i % 4}
    filled = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2_048
