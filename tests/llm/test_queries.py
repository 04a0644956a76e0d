"""Tests for every query on empty tables and synthetic data with nulls, duplicates and conflicting columns."""

import re

import pytest

from skyledger.llm import queries
from tests.compare import get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns

IDS = [None, *range(1, len(EDGE_CASE_TEXTS))]
TABLES = {
    "documents": (
        DOCUMENT_SCHEMA,
        [(n, t, n and "x", None, None) for n, t in zip(IDS, EDGE_CASE_TEXTS)],
    ),
    "labels": ("doc_id long, quality int", [(n, n and n % 2) for n in IDS]),
    "pages": (
        "page_id long, url string, html string",
        list(zip(IDS, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)),
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [1.0]), (1, [1.0]), (None, None)],
    ),
}
CONFLICTING_COLUMNS = "held_out score domain epoch n_tokens found rated fingerprint host query bar".split()
EXPECTED_ROW_COUNTS = {
    queries.language_id: 20,
    queries.html_extraction: 20,
    queries.simhash_groups: 20,
    queries.language_model_scores: 20,
    queries.sentencepiece_tokens: 20,
    queries.quality_scores: 20,
    queries.nearest_neighbours: 1,
    queries.source_mixture: None,
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "odd"])
def folder(spark, tmp_path_factory, request) -> tuple[str, int]:
    path = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in TABLES.items():
        df = with_conflicting_columns(
            spark.createDataFrame(rows * request.param, schema), *CONFLICTING_COLUMNS
        )
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path), request.param


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_query_returns_expected_row_count(spark, folder, query):
    data_dir, n_copies = folder
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    rows = result_df.collect()
    assert "clash" not in str(rows) and bool(rows) == bool(n_copies)
    assert not n_copies or EXPECTED_ROW_COUNTS[query] in (len(rows), None)
