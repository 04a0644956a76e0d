"""End-to-end corpus pipeline tests. The injected duplicates and low-quality texts are synthetic."""

import pytest

import corpus_pipeline
from skyledger.llm.queries import read_corpus_table
from skyledger.runtime import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_key,
    with_conflicting_columns,
)

COPY, NEAR_COPY, JUNK, NO_LETTERS = range(10**6, 10**6 + 4)


def test_each_stage_drops_expected_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    clean_df = docs_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("quality = 1")
    clean_rows = collect_by_key(clean_df)
    original = max(clean_rows.values(), key=lambda row: row.n_chars)
    injected_texts = {
        COPY: original.text,
        NEAR_COPY: f"{original.text} more",
        JUNK: "Buy$$$ now%%% " * 99,
    }

    def make_injected_documents(texts_by_id):
        rows = [
            (doc_id, text, original.lang, "src0", len(text))
            for doc_id, text in texts_by_id.items()
        ]
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)

    ids_by_stage = {}
    docs_df = docs_df.union(make_injected_documents(injected_texts))
    for name, stage_fn in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        input_df = (
            docs_df.union(make_injected_documents({NO_LETTERS: "1 2 3"}))
            if name == "language_id"
            else docs_df
        )
        docs_df = stage(stage_fn(spark, input_df, sample_dir), name)
        ids_by_stage[name] = collect_by_key(docs_df).keys()

    after_quality, after_language, after_dedup, after_mixing, after_encoding = (
        ids_by_stage.values()
    )
    assert JUNK not in after_quality and NO_LETTERS not in after_language
    assert len(clean_rows.keys() & after_language) > 0.98 * len(clean_rows)
    assert {COPY, NEAR_COPY} <= after_language - after_dedup
    assert (
        after_quality >= after_language > after_dedup > after_mixing == after_encoding
    )
    assert docs_df.filter("NOT round_trip").isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(spark, sample_dir, name):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    base_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    docs_df = with_conflicting_columns(base_df, "score", "domain", "row")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir)
    assert {row.doc_id for row in result_df.collect()} <= {row[0] for row in rows}
    assert (
        name == "sentencepiece"
        or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_encodes_each_retained_document_once(spark, data_root):
    rows = collect_by_key(corpus_pipeline.run(spark, str(data_root / "sf0.001")))
    assert rows and all(row.round_trip and row.n_tokens for row in rows.values())


def test_failed_run_resumes_from_last_checkpoint(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_filter_stages(**conditions):
        stages = [
            (name, lambda _, df, __, condition=condition: df.filter(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))

    failing_condition = "assert_true(doc_id < 5, 'lost') IS NULL"
    with pytest.raises(Exception, match="lost"):
        run_filter_stages(first="doc_id < 10", second=failing_condition)
    assert [path.name for path in tmp_path.iterdir()] == ["first"]
    assert collect_by_key(
        run_filter_stages(first=failing_condition, second="doc_id > 7")
    ).keys() == {8, 9}
