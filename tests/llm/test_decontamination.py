"""Test benchmark decontamination against the reference SQL and on handcrafted contaminated documents."""

import pytest

from quotelake.llm import queries, queries_sql, sparse_joins
from quotelake.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_edge_case_documents,
    make_document_rows,
    run_sql,
    words,
    write_corpus,
)
from tests.samples import collect_sorted_rows, table

ITEMS = [
    (10, "one two three four"),
    (9, "two three four"),
    (9, "two three four"),
    (None, "Éa b"),
    (3, "?!"),
    (4, None),
]
TEXTS = [
    None,
    "one two, not three four",
    "éa b",
    "ÉA-B",
    "(ONE two...three four) stays: two three four",
]


@pytest.fixture
def benchmark(spark):
    return table(spark, ITEMS, SCHEMAS["benchmark"])


def test_report_matches_reference_sql_without_python_udfs(spark, export_dir, capsys):
    report_df = queries.benchmark_contamination(spark, export_dir)
    expected = run_sql(queries_sql.CONTAMINATION_PER_DOCUMENT, export_dir)
    assert_tables_equal(report_df.toArrow(), expected)
    assert any(expected["contaminated"].to_pylist())
    report_df.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi, BuildRight" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


def test_edge_cases_match_reference_sql(spark, tmp_path):
    passage = words(5, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS,
        " ".join(passage[:9]),
        " ".join(passage[2:12] * 2),
        "_".join(passage).upper(),
    ]
    items = [*ITEMS, (100, " ".join(passage)), (2, " ".join(passage[1:13])), (7, "x")]
    corpus_dir = write_corpus(
        tmp_path, documents=make_document_rows(texts), benchmark=items
    )
    expected = run_sql(queries_sql.CONTAMINATION_PER_DOCUMENT, corpus_dir)
    assert_tables_equal(
        queries.benchmark_contamination(spark, corpus_dir).toArrow(), expected
    )


@pytest.mark.parametrize(
    "max_broadcast", [1_000, 0], ids=["hash set", "overfull filter"]
)
def test_matches_are_verified_and_merged_into_spans(
    spark, benchmark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(sparse_joins, "MAX_FILTER_WORDS", 1)
    large_benchmark_df = benchmark.union(
        table(spark, [(50, " ".join(words(1, 300)))], SCHEMAS["benchmark"])
    )
    contamination_df = find_contamination(
        make_edge_case_documents(spark, TEXTS),
        large_benchmark_df,
        width=3,
        max_broadcast=max_broadcast,
    )
    assert sorted(contamination_df.collect()) == [
        (3, [(0, 2)], []),
        (4, [(0, 4), (5, 8)], [9, 10]),
    ]


def test_report_includes_all_rows_with_non_null_id(spark, benchmark):
    report_df = build_contamination_report(
        make_edge_case_documents(spark, TEXTS), benchmark, width=3
    )
    expected = [(0, 0, 0), (1, 5, 0), (2, 2, 0), (3, 2, 2), (4, 8, 7), (4, 8, 7)]
    assert collect_sorted_rows(report_df, "doc_id", "n_words", "n_hit") == expected


def test_removing_documents_or_spans_preserves_other_columns(spark, benchmark):
    docs_df = make_edge_case_documents(spark, TEXTS)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark, width=3)
    ) == collect_sorted_rows(docs_df.where("doc_id < 3"))
    cleaned_df = remove_contaminated_spans(docs_df, benchmark, width=3)
    assert collect_sorted_rows(
        cleaned_df.drop("text", "n_chars")
    ) == collect_sorted_rows(docs_df.where("doc_id >= 0").drop("text", "n_chars"))
    assert collect_sorted_rows(cleaned_df.where("doc_id < 3")) == collect_sorted_rows(
        docs_df.where("doc_id < 3")
    )
    assert collect_sorted_rows(cleaned_df.where("doc_id >= 3"), "text", "n_chars") == [
        ("", 0),
        ("(stays: ", 8),
        ("(stays: ", 8),
    ]
