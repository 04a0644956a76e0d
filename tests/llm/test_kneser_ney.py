"""Tests for the Kneser-Ney n-gram model against a dictionary-based reference implementation."""

import math
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.fs as filesystems
import pytest

from skyledger.llm import hash_arrays, kneser_ney, queries
from skyledger.llm.hash_arrays import HashArrays, MappedArrays, leading
from skyledger.llm.kneser_ney import (
    estimate_discounts,
    fit_kneser_ney,
    load_kneser_ney,
    score_documents,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    padded = ["start"] * (order - 1) + tokenize(text)
    return list(zip(*(padded[start:] for start in range(order))))


def compute_reference_scores(train_texts: list, texts: list, order: int) -> list[float]:
    counts = [
        Counter(ngram for text in train_texts for ngram in extract_ngrams(text, order))
    ]
    while len(counts) < order:
        counts.insert(0, Counter(ngram[1:] for ngram in counts[0]))
    discounts = [
        (0, *estimate_discounts(*map(list(order_counts.values()).count, (1, 2, 3, 4))))
        for order_counts in counts
    ]
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for order_counts, order_discounts in zip(counts, discounts):
        for ngram, count in order_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += order_discounts[min(count, 3)]

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[0]) + 1)
        context = ngram[:-1]
        count = counts[len(ngram) - 1][ngram]
        if not context_totals[context]:
            return compute_probability(ngram[1:])
        discounted_count = count - discounts[len(ngram) - 1][min(count, 3)]
        return (
            discounted_count + backoff_mass[context] * compute_probability(ngram[1:])
        ) / context_totals[context]

    return [
        sum(
            math.log10(compute_probability(ngram))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]


def rated(spark, model, texts):
    rows = collect_by_key(
        make_documents(spark, texts).select(
            "doc_id", model.score("text").alias("rated")
        )
    )
    return [rows[n].rated for n in range(len(texts))]


@pytest.mark.parametrize(
    ("order", "shard_size"), [(1, 10**6), (3, 10**6), (3, 900), (4, 5_000)]
)
def test_scores_match_reference_model(spark, order, shard_size):
    train_texts = [*(prose(seed % 50, 200) for seed in range(60)), *EDGE_CASE_TEXTS]
    texts = [*EDGE_CASE_TEXTS, prose(1, 200), prose(99, 500), prose(3, lang="east")]
    train_df = with_conflicting_columns(
        make_documents(spark, train_texts), "shard", "word", "uses"
    )
    results = rated(spark, fit_kneser_ney(train_df, order, shard_size), texts)
    assert [row.score for row in results] == pytest.approx(
        compute_reference_scores(train_texts, texts, order)
    )
    assert [row.n_tokens for row in results] == [len(tokenize(text)) for text in texts]
    assert results[-1].perplexity == pytest.approx(10 ** (-results[-1].score / 81))


def test_shuffle_scoring_matches_memory_mapped_scoring(spark, monkeypatch):
    train_texts = [*(prose(seed, 200) for seed in range(40)), *EDGE_CASE_TEXTS]
    model = fit_kneser_ney(make_documents(spark, train_texts), shard_size=900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 200) for seed in range(30, 50)),
        prose(99, 20_000),
    ]
    rows = [
        *enumerate(texts),
        *[(7, prose(1))] * 15,
        (None, None),
        (None, prose(2, lang="east")),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    docs_df = with_conflicting_columns(docs_df, "piece", "row", "rated", "score")
    monkeypatch.setattr(kneser_ney, "_BYTES_AT_ONCE", 20_000)
    mmap_df = score_documents(docs_df, model, max_mapped_entries=model.entries)
    shuffled_df = score_documents(docs_df, model, max_mapped_entries=model.entries - 1)
    assert "Exchange" not in get_physical_plan(
        mmap_df
    ) and "Exchange" in get_physical_plan(shuffled_df)
    actual = Counter(shuffled_df.collect())
    assert actual == Counter(mmap_df.collect()) and actual.total() == len(rows)
    assert (
        score_documents(make_documents(spark, []), model, model.entries - 1).collect()
        == []
    )


def test_long_text_is_counted_and_scored_without_truncation(spark):
    texts = ["a b c a b d " * 100_000 + "e f"]
    (result,) = rated(spark, fit_kneser_ney(make_documents(spark, texts)), texts)
    assert result.n_known == 600_003
    assert result.score == pytest.approx(compute_reference_scores(texts, texts, 3)[0])


def test_text_probabilities_sum_to_one(spark):
    model = fit_kneser_ney(make_documents(spark, ["", "", "", "a", "a", "a a"]))
    bit_to_token = str.maketrans({"0": "a ", "1": "unknown "})
    texts = [f"{number:b}"[1:].translate(bit_to_token) for number in range(1, 2**14)]
    assert 0.995 < sum(10**row.score for row in rated(spark, model, texts)) <= 1


def test_empty_training_data_produces_empty_model(spark):
    model = fit_kneser_ney(make_documents(spark, []))
    assert [tuple(row) for row in rated(spark, model, ["a b"])] == [
        (3, 0, 0.0, 0.0, 1.0)
    ]
    assert rated(spark, model, []) == []


def test_saved_model_is_relocatable_and_cannot_be_overwritten(spark, tmp_path):
    train_df = make_documents(spark, [prose(0)])
    texts = [prose(0), prose(1)]
    model = fit_kneser_ney(train_df, folder=f"{tmp_path}/model")
    with pytest.raises(FileExistsError):
        fit_kneser_ney(train_df, folder=f"{tmp_path}/model")
    copied_dir = shutil.copytree(f"{tmp_path}/model", f"{tmp_path}/a copy")
    assert rated(spark, load_kneser_ney(spark, copied_dir), texts) == rated(
        spark, model, texts
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(1, 1, 90, 1)
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("remote", [False, True])
def test_hash_array_lookup_returns_stored_values(tmp_path, monkeypatch, remote):
    rng = np.random.default_rng(0)
    hashes, missing_hashes = np.sort(
        rng.integers(2**64, size=(2, 20_000), dtype=np.uint64)
    )
    values = [rng.zipf(1.3, 20_000) % 2**40, rng.integers(3, size=20_000)]
    if remote:
        remote_fs = filesystems.SubTreeFileSystem("/", filesystems.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "locate", lambda location: (remote_fs, location[1:])
        )
        monkeypatch.setattr(
            hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
        )
    table = HashArrays(str(tmp_path / "table"), shard_bits=2, width=2)
    for shard in range(4):
        shard_mask = leading(hashes, 2) == shard
        table.write(
            shard, hashes[shard_mask], [column[shard_mask] for column in values]
        )
    mapped = MappedArrays(table, frozenset(range(4)))
    sample_indices = rng.integers(20_000, size=50_000)
    assert np.array_equal(
        mapped.lookup(hashes[sample_indices]),
        [column[sample_indices] for column in values],
    )
    assert not mapped.lookup(missing_hashes).any()


def test_query_counts_are_exact_and_model_beats_unigrams_on_held_out_text(
    spark, sample_dir
):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(
        token for n in texts.keys() - held_out_ids for token in tokenize(texts[n])
    )
    rows = collect_by_key(queries.language_model_scores(spark, sample_dir))
    total = counts.total()
    for n, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected = (
            n,
            n in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            pytest.approx(unigram_score),
        )
        assert rows[n][:6] == expected
    assert sum(rows[n].score - rows[n].base_score for n in held_out_ids) > 0
