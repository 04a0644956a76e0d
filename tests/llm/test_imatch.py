"""Tests for I-Match fingerprints."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from skyledger.llm import imatch
from tests.compare import get_physical_plan, get_operator_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)

TEXTS = [*(prose(seed, 300) for seed in range(60)), *EDGE_CASE_TEXTS]
IDF_RANGE = (math.log(2), math.log(len(TEXTS) / 1.5))


def extract_terms(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in extract_terms(text))
TERMS_IN_IDF_RANGE = {
    term for term, count in DOCUMENT_FREQUENCIES.items() if 2 <= count <= len(TEXTS) / 2
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return imatch.build_lexicon(
        with_conflicting_columns(make_documents(spark, TEXTS), "term", "count"),
        IDF_RANGE,
    )


def compute_fingerprints(spark, lexicon, texts, **options) -> list[str]:
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "term", "digest", "key_0", "fingerprint"
    )
    rows = collect_by_key(imatch.fingerprint_texts(docs_df, lexicon, **options))
    return [rows[n].fingerprint for n in range(len(texts))]


def test_lexicon_matches_terms_in_idf_range(spark, lexicon):
    expected_df = spark.createDataFrame(
        [(t,) for t in TERMS_IN_IDF_RANGE], "t string"
    ).select(F.xxhash64("t"))
    assert sorted(lexicon.terms.select("term").collect()) == sorted(
        expected_df.collect()
    )
    assert 0 < lexicon.size == len(TERMS_IN_IDF_RANGE) < len(DOCUMENT_FREQUENCIES)


def test_fingerprint_depends_only_on_distinct_lexicon_terms(spark, lexicon):
    lexicon_terms = sorted(extract_terms(TEXTS[0]) & TERMS_IN_IDF_RANGE)
    equivalent_texts = [
        TEXTS[0],
        " ".join(lexicon_terms),
        f"unheard {'; '.join(lexicon_terms[::-1] * 2_000).upper()}",
    ]
    *fingerprints, edited_fingerprint = compute_fingerprints(
        spark, lexicon, [*equivalent_texts, " ".join(lexicon_terms[1:])]
    )
    assert (
        len(set(fingerprints)) == 1 and edited_fingerprint[:16] != fingerprints[0][:16]
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    fingerprints = compute_fingerprints(
        spark, lexicon, [" ".join(words[n:] + other_words[:n]) for n in (0, 8, 75, 300)]
    )
    similarity_cols = [
        imatch.fingerprint_similarity(F.lit(fingerprints[0]), F.lit(edited))
        for edited in fingerprints
    ]
    identical, small_edit, large_edit, unrelated = (
        spark.range(1).select(*similarity_cols).first()
    )
    assert 1 == identical > small_edit > large_edit > unrelated == 0


def test_texts_with_too_few_terms_match_only_themselves(spark, lexicon):
    fingerprints = compute_fingerprints(spark, lexicon, EDGE_CASE_TEXTS * 2)
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )


def test_shuffle_and_broadcast_joins_produce_same_fingerprints(spark, lexicon):
    assert compute_fingerprints(spark, lexicon, TEXTS) == compute_fingerprints(
        spark, lexicon, TEXTS, max_broadcast_terms=0
    )


def test_handles_duplicate_rows_and_null_keys(spark, lexicon):
    rows = [
        (1, TEXTS[0], "a"),
        (1, TEXTS[0], "a"),
        (None, TEXTS[1], "b"),
        (None, None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, code string")
    result_df = imatch.fingerprint_texts(docs_df, lexicon, carry=["code"])
    expected = Counter([(1, "a"), (None, "b"), (None, None)])
    assert Counter(row[:2] for row in result_df.collect()) == expected
    assert [result_df.filter("doc_id = 1").first().fingerprint] == compute_fingerprints(
        spark, lexicon, TEXTS[:1]
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, sample_dir):
    empty_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "doc_id < 0"
    )
    result_df = imatch.fingerprint_texts(empty_df, imatch.build_lexicon(empty_df))
    assert "Python" not in get_physical_plan(result_df) and result_df.collect() == []


def compute_similarity_to_first(spark, fingerprints: list[str]) -> list[float]:
    similarity_cols = [
        imatch.fingerprint_similarity(F.lit(fingerprints[0]), F.lit(other))
        for other in fingerprints[1:]
    ]
    return list(spark.range(1).select(*similarity_cols).first())


@pytest.mark.parametrize("ending", ["", " copy{}"])
def test_detects_near_duplicates_covering_a_third_of_corpus(spark, ending):
    duplicated_text = prose(100, 300)
    corpus = [*TEXTS[:60], *(duplicated_text + ending.format(n) for n in range(30))]
    lexicon = imatch.build_lexicon(make_documents(spark, corpus))
    words = duplicated_text.split()
    other_words = TEXTS[1].split()
    edits = [["unheard", *words[1:]], words[:225] + other_words[:75]]
    texts = [duplicated_text, duplicated_text.upper(), *map(" ".join, edits), TEXTS[2]]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    uppercased, small_edit, large_edit, unrelated = compute_similarity_to_first(
        spark, fingerprints
    )
    assert 1 == uppercased > small_edit > 0.5 > large_edit > unrelated == 0
    assert fingerprints == compute_fingerprints(
        spark, lexicon, texts, max_broadcast_terms=0
    )


def test_texts_stay_similar_across_min_terms_threshold(spark, lexicon):
    stop_terms = [
        term for term, count in DOCUMENT_FREQUENCIES.items() if count > len(TEXTS) / 2
    ]
    texts = [" ".join(stop_terms + sorted(TERMS_IN_IDF_RANGE)[:n]) for n in (4, 5)]
    assert (
        0.5
        < compute_similarity_to_first(
            spark, compute_fingerprints(spark, lexicon, texts)
        )[0]
        < 1
    )


def test_lexicon_and_stop_terms_are_not_aggregated_as_individual_rows(spark, lexicon):
    operator_counts = get_operator_row_counts(
        imatch.fingerprint_texts(make_documents(spark, TEXTS), lexicon)
    )
    _, aggregated_row_count = operator_counts[
        [name for name, _ in operator_counts].index("ObjectHashAggregate") - 1
    ]
    rare_term_count = sum(count == 1 for count in DOCUMENT_FREQUENCIES.values())
    assert (
        aggregated_row_count
        <= len(TEXTS) + rare_term_count
        < sum(DOCUMENT_FREQUENCIES[term] for term in TERMS_IN_IDF_RANGE)
    )


def test_first_signature_is_hash_of_sorted_lexicon_terms(spark, lexicon):
    term_rows = [
        (n, sorted(extract_terms(text) & TERMS_IN_IDF_RANGE))
        for n, text in enumerate(TEXTS[:60])
    ]
    hashes_expr = "sort_array(transform(terms, term -> hash(xxhash64(term))))"
    terms_df = spark.createDataFrame(term_rows, "doc_id long, terms array<string>")
    expected = collect_by_key(
        terms_df.selectExpr("doc_id", f"xxhash64({hashes_expr}) AS signature")
    )
    for n, fingerprint in enumerate(compute_fingerprints(spark, lexicon, TEXTS[:60])):
        assert int(fingerprint[:16], 16) == expected[n].signature % 2**64


@pytest.mark.parametrize("listed", [0, 3])
@pytest.mark.parametrize("broadcast", [0, imatch.MAX_BROADCAST_TERMS])
def test_truncating_stop_terms_does_not_change_fingerprints(
    spark, lexicon, monkeypatch, listed, broadcast
):
    stop_terms_text = " ".join(
        term for term, count in DOCUMENT_FREQUENCIES.items() if count > len(TEXTS) / 2
    )
    texts = [*TEXTS[55:], stop_terms_text, "all of these words are unheard"]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(imatch, "MAX_STOP_TERMS", listed)
    truncated_lexicon = imatch.build_lexicon(make_documents(spark, TEXTS), IDF_RANGE)
    assert len(truncated_lexicon.stop_terms) == listed < len(lexicon.stop_terms)
    actual = imatch.fingerprint_texts(
        docs_df, truncated_lexicon, max_broadcast_terms=broadcast
    ).collect()
    assert Counter(actual) == Counter(
        imatch.fingerprint_texts(docs_df, lexicon).collect()
    )
