"""Tests for the ``skyledger.llm`` command-line interface."""

import pytest

from skyledger.llm import __main__ as command
from skyledger.llm.queries import MIXTURE


def test_saved_mixture_matches_target_weights(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda _: spark)
    command.main(
        ["source_mixture", "--data", sample_dir, "--output", f"{tmp_path}/mixture"]
    )
    mixture_df = spark.read.parquet(f"{tmp_path}/mixture")
    token_counts = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    percentages = {
        domain: 100 * count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert percentages == pytest.approx(MIXTURE.weights["domain"], abs=2)
