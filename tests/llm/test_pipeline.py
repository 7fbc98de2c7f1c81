"""Corpus pipeline tests. The toxic terms, benchmark item and password are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.session import create_local_df
from panelcast.storage import materialize
from panelcast.storage.scratch import get_shared_directory
from tests.llm.corpus import documents, sort_rows, prose

LEAKED_PASSAGE = prose(500, 40)
CLEAN_DOCS = {doc_id: prose(doc_id + 100, 80) for doc_id in range(40)}
TOXIC_DOCS = {doc_id: f"{prose(doc_id, 60)} grobnak fyxel" for doc_id in range(40, 55)}
DUPLICATE_DOCS = {60: CLEAN_DOCS[0], 61: CLEAN_DOCS[1].replace(" ", "\n")}
LEAK_AND_SECRET_DOCS = {
    70: f"{prose(70, 90)} {LEAKED_PASSAGE[:90]}x{LEAKED_PASSAGE[92:]}",
    71: "my password=madeUp12345678 ok",
}


def write_corpus(spark, output_dir, texts):
    docs = documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    label_rows = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id < 52
    ]
    tables = {
        "documents": docs,
        "labels": create_local_df(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, LEAKED_PASSAGE)] if texts else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | LEAK_AND_SECRET_DOCS,
    )


def test_packed_tokens_reflect_all_pipeline_stages(spark, corpus_dir, library_ids):
    shared_dir = Path(get_shared_directory(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in chunks}
    expected_docs = CLEAN_DOCS | {71: "my [SECRET] ok"}
    assert actual == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected_docs.items()
    }
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_masking_updates_character_count(spark, corpus_dir):
    rows = [(1, LEAK_AND_SECRET_DOCS[71], 99), (2, None, None)]
    docs = create_local_df(spark, rows, "doc_id long, text string, n_chars long")
    masked = corpus_pipeline.hide_secrets(spark, docs, corpus_dir)
    assert (masked.dtypes, masked.collect()) == (
        docs.dtypes,
        [(1, "my [SECRET] ok", 14), rows[1]],
    )


def test_edge_case_rows_keep_schema_between_stages(spark, corpus_dir, odd_docs):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
    ids = [1, 4, 5, 6, 7, None, None, -(2**63), 2**63 - 1]
    assert sort_rows(docs.filter("piece = 0").select("doc_id").collect()) == sort_rows(
        zip(ids)
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []
