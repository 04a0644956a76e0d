"""Tests for language identification."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language, queries
from skyledger.llm.language import (
    FtrlConfig,
    NgramSpace,
    fit_language_model,
    filter_by_language,
)
from skyledger.llm.sampling import held_out
from skyledger.llm.text import CharacterClasses
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)

LANGS = ["south"] * 60 + ["north"] * 20 + ["east"] * 6


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [prose(seed, lang=lang) for seed, lang in enumerate(LANGS)]
    edge_cases = [
        (None, "south"),
        ("123", "digits"),
        ("no label", None),
        (texts[0], "south"),
    ]
    return make_documents(spark, *map(list, zip(*zip(texts, LANGS), *edge_cases)))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        with_conflicting_columns(labelled, "count", "place", "digest", "n")
    )


def identify_languages(df, model):
    return collect_by_key(
        df.select("doc_id", model.identify("text").alias("x")).select("doc_id", "x.*")
    )


def test_predicts_language_of_unseen_texts(spark, model):
    texts = [
        prose(1_000 + n_words, n_words, lang)
        for lang in SYLLABLES
        for n_words in (8, 250_000)
    ]
    rows = identify_languages(make_documents(spark, texts), model)
    assert model.languages == ("east", "north", "south")
    assert [rows[n].lang_pred for n in range(6)] == [
        lang for lang in SYLLABLES for _ in range(2)
    ]
    assert all(0.5 < row.score <= 1 for row in rows.values())


def test_prediction_uses_full_text(spark, model):
    text = prose(1, 5, "north") + " 0" * 600_000 + prose(2, 500, "east")
    assert (
        identify_languages(make_documents(spark, [text]), model)[0].lang_pred == "east"
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    texts = [None, "", " 12 ?! 😀", "\u0301", prose(7), prose(8, lang="north")]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score", "lang_pred"
    )
    rows = identify_languages(docs_df, model)
    assert [tuple(rows[n])[1:] for n in range(4)] == [("und", 0.0)] * 4
    assert collect_by_key(filter_by_language(docs_df, model)).keys() == {4, 5}
    filtered_df = filter_by_language(docs_df, model, languages=("north",))
    assert filtered_df.collect() == docs_df.filter("doc_id = 5").collect()


def test_model_fit_on_empty_data_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, []))
    docs_df = make_documents(spark, ["words", "123", None])
    assert identify_languages(docs_df, model)[0].lang_pred == "und"
    assert collect_by_key(filter_by_language(docs_df, model)).keys() == {0}


def test_downsampling_preserves_rare_languages_and_idf(labelled, model):
    sampled_model = fit_language_model(
        labelled, max_examples=24, ftrl=FtrlConfig(l1=0.2)
    )
    assert sampled_model.languages == model.languages and np.array_equal(
        sampled_model.idf, model.idf
    )
    assert 0 < len(sampled_model.active) < len(model.active) / 2


def test_windows_count_each_ngram_once(monkeypatch):
    char_classes, text = CharacterClasses(), prose(3)
    expected_counts = NgramSpace().count(text, char_classes)
    monkeypatch.setattr(language, "_WINDOW", 7)
    assert np.array_equal(expected_counts, NgramSpace().count(text, char_classes))
    assert sorted(NgramSpace(longest=2).count("Ab, AB!", char_classes)[1]) == [
        2,
        2,
        2,
        2,
        2,
        3,
    ]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_held_out_documents_are_identified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    ground_truth_df = queries.read_corpus_table(spark, sample_dir, "documents")
    masked_df = ground_truth_df.withColumn(
        "lang", F.when(held_out(4), "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.language_id(spark, str(tmp_path))
    rows = predictions_df.filter("held_out").join(ground_truth_df, "doc_id").collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert (
        accuracy > 0.98 and abs(np.mean([row.score for row in rows]) - accuracy) < 0.05
    )
