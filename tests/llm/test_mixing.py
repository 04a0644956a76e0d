"""Tests for mixing documents according to target weights."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.llm.joins import salted_lookup
from skyledger.llm.mixing import MixtureConfig, mix_documents, plan_budgets
from skyledger.llm.sampling import draw
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns

NESTED_RECIPE = MixtureConfig(
    {"domain": {"web": 3, "books": 1}, "lang": {"en": 2}, "source": {"spam": 0}}
)


def compute_token_budgets(spark, config, tokens_by_path: dict[str, int]) -> list[int]:
    rows = [(path.split("/"), count) for path, count in tokens_by_path.items()]
    leaves_df = (
        spark.createDataFrame(rows, "path array<string>, tokens long")
        .coalesce(1)
        .cache()
    )
    budgets = {
        "/".join(row.path): row.budget
        for row in plan_budgets(leaves_df, config).collect()
    }
    return [budgets[path] for path in tokens_by_path]


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ([999, 999, 999, 999, 999], [300, 300, 300, 300, 0]),
        ([100, 999, 999, 999, 999], [100, 500, 300, 300, 0]),
        ([100, 150, 999, 999, 999], [100, 150, 650, 300, 0]),
        ([100, 150, 200, 999, 999], [100, 150, 200, 750, 0]),
        ([100, 150, 200, 250, 999], [100, 150, 200, 250, 0]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, expected
):
    paths = ["web/en/a", "web/en/b", "web/de/c", "books/en/d", "books/de/spam"]
    assert (
        compute_token_budgets(
            spark,
            replace(NESTED_RECIPE, total_tokens=1_200),
            dict(zip(paths, supplies)),
        )
        == expected
    )


def test_budgets_are_integers_and_sum_to_total(spark):
    config = MixtureConfig(
        {"a": {}, "b": {}}, {("x", "3"): 5}, total_tokens=101, max_epochs=2
    )
    assert compute_token_budgets(
        spark, config, {"x/1": 90, "x/2": 90, "x/3": 10, "y/3": 90}
    ) == [16, 15, 20, 50]


def test_each_leaf_samples_epochs_in_seeded_order_until_budget_is_met(spark):
    rows = [
        (n, "hot" if n % 10 else f"cold{n % 20}", 1 + n * 7 % 23) for n in range(2_000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, n long")
    config = MixtureConfig(
        {"source": {"hot": 5, "cold0": 2}}, total_tokens=12_000, max_epochs=3, seed=5
    )
    epoch_cols = (F.lit(epoch).cast("long") for epoch in range(3))
    draws_df = docs_df.withColumn(
        "draws", F.array(*(draw(5, epoch, "doc_id") for epoch in epoch_cols))
    )
    expected, draw_rows = [], draws_df.collect()
    for source, budget in {"hot": 7_500, "cold0": 3_000, "cold10": 1_500}.items():
        source_rows = [row for row in draw_rows if row.source == source]
        for epoch, _, row in sorted(
            (e, row.draws[e], row) for e in range(3) for row in source_rows
        ):
            expected += [(row.doc_id, epoch)] * (budget > 0)
            budget -= row.n

    def collect_sample(df, config):
        return sorted(
            mix_documents(df, config, F.col("n")).select("doc_id", "epoch").collect()
        )

    assert collect_sample(docs_df.repartition(5), config) == sorted(expected)
    assert collect_sample(docs_df, replace(config, seed=6)) != sorted(expected)


def test_nulls_duplicates_and_conflicting_columns_pass_through(spark):
    long_text = "a " * 300_000
    rows = [
        (1, None, None, None, None),
        (None, "", "en", None, 0),
        (2, long_text, None, "s", 1),
    ]
    rows += [(3, "twice over", "en", "s", 10)] * 2
    conflicting_columns = (
        "path",
        "row",
        "salt",
        "last",
        "tokens",
        "full_epochs",
        "a.b",
        "epoch",
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), *conflicting_columns
    )
    mixed_df = mix_documents(
        docs_df, MixtureConfig({"lang": {}, "source": {}}, corpus_share=9, max_epochs=2)
    )
    expected = [(*row[:-1], epoch) for row in docs_df.collect() for epoch in (0, 1)]
    assert mixed_df.columns == docs_df.columns
    assert Counter(map(tuple, mixed_df.collect())) == Counter(expected)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_documents(
            spark.createDataFrame([], DOCUMENT_SCHEMA), MixtureConfig({"lang": {}})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"lang": {"en": -1}})


def test_salted_lookup_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(6_000).withColumn(
        "key", F.when(F.col("id") > 0, F.least("id", F.lit(99)))
    )
    lookup_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("first")
    )
    joined_df = salted_lookup(skewed_df, lookup_df, "key", F.col("id"))
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 6_000 and all(row.first == row.key for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 1_500
