"""Tests for saving and loading classifiers. All clean and low-quality texts are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from skyledger.llm import quality
from skyledger.llm.language import LanguageModel, fit_language_model
from skyledger.llm.model_files import load_classifier, save_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_documents, prose


@pytest.mark.parametrize("langs", [[*SYLLABLES] * 6, []])
def test_loaded_language_model_matches_original_predictions(spark, tmp_path, langs):
    texts = [prose(seed, lang=lang) for seed, lang in enumerate(langs)]
    model = fit_language_model(make_documents(spark, texts, langs))
    model_dir = f"{tmp_path}/model"
    save_classifier(spark, model, model_dir)
    loaded_model = load_classifier(spark, LanguageModel, model_dir)
    unseen_df = make_documents(spark, [*EDGE_CASE_TEXTS, prose(99)])
    predictions = unseen_df.select(
        model.identify("text"), loaded_model.identify("text")
    ).collect()
    assert loaded_model.languages == tuple(sorted(set(langs)))
    assert all(before == after for before, after in predictions)


def test_quality_model_round_trips_and_rejects_wrong_type_and_overwrite(
    spark, tmp_path
):
    texts = [prose(seed) if seed % 2 else "Buy$$$ now " * seed for seed in range(20)]
    stats_df = quality.compute_document_statistics(make_documents(spark, texts))
    labels_df = spark.range(20).selectExpr("id AS doc_id", "id % 2 AS quality")
    model = quality.fit_quality_model(stats_df, labels_df)
    model_dir = f"{tmp_path}/model"
    save_classifier(spark, model, model_dir)
    loaded_model = load_classifier(spark, quality.QualityModel, model_dir)
    scores = stats_df.select(
        model.score("statistics"), loaded_model.score("statistics")
    ).collect()
    assert all(before == after for before, after in scores) and len(set(scores)) > 1
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        load_classifier(spark, LanguageModel, model_dir)
    with pytest.raises(AnalysisException):
        save_classifier(spark, model, model_dir)
