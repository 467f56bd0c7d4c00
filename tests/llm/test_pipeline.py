"""The whole way from raw documents to packed sequences, on a small, an untidy and an empty table."""

import os

import pytest

import corpus_pipeline
from dabbaflow.llm import jobs
from dabbaflow.llm.tables import written


@pytest.mark.parametrize("table", ["sf0.001", "odd", "none"])
def test_stages_keep_whole_documents_and_pack_them_all(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd" if table == "none" else table)
    docs = jobs.read(spark, folder, "documents")
    docs = docs.limit(0) if table == "none" else docs
    before, columns = {tuple(r) for r in docs.collect()}, docs.columns
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        rows = [tuple(r) for r in docs.collect()]
        assert docs.columns == columns and set(rows) <= before, name
        sizes.append(len(rows))
    assert sizes[0] >= sizes[1] >= sizes[2] >= 0.4 * len(before)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sum(r["piece"] == 0 for r in packed) == len(rows)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (a, offset, length), (b, start, _) in zip(places, places[1:]):
        assert start == (offset + length if a == b else 0)
