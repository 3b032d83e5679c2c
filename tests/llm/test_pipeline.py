"""Test the pipeline end to end on a corpus with one synthetic case for each stage."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm.corpus import read_table
from quotelake.llm.tokenization import resolve_tokenizer_path
from quotelake.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    write_corpus,
)

TOXIC_DOC_IDS = range(20, 40)
COPIES, LEAKING, PRIVATE = (100, 101), 102, 103


@pytest.fixture
def corpus(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            prose(seed, 80) + " zorg" * (seed in TOXIC_DOC_IDS)
            for seed in range(len(EDGE_CASE_TEXTS), 100)
        ),
    ]
    texts += [
        texts[50],
        f"{texts[51]} Thanks.",
        prose(102, 50) + prose(999, 12).rjust(200),
        "Mail kim@example.org",
    ]
    rows = make_document_rows(texts)
    rows += [rows[PRIVATE], rows[100], (None, "no id", None, None, None)]
    labels = [(doc_id, None, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(25, 100)]
    return (
        write_corpus(
            tmp_path, documents=rows, labels=labels, benchmark=[(1, prose(999, 12))]
        ),
        texts,
    )


def test_each_stage_applies_to_previous_stage_output(spark, corpus):
    corpus_dir, texts = corpus
    docs_df = read_table(spark, corpus_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )
    schema = docs_df.dtypes
    expected_ids = set(range(len(texts)))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (TOXIC_DOC_IDS, COPIES, [LEAKING], []), strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids -= set(dropped_ids)
        assert {
            row.doc_id for row in docs_df.collect()
        } == expected_ids and docs_df.dtypes == schema

    pieces = corpus_pipeline.pack(spark, docs_df, corpus_dir).collect()
    redacted_token_ids = (
        Tokenizer.from_file(resolve_tokenizer_path())
        .encode("Mail [EMAIL]", add_special_tokens=False)
        .ids
    )
    assert {row.doc_id for row in pieces} == expected_ids
    assert [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in pieces
        if row.doc_id == PRIVATE
    ] == [[*redacted_token_ids, 0]] * 2
