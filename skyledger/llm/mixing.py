"""Sample a corpus to target mixture weights using hierarchical token budgets.

The configured levels, such as domain, language and source, form a tree. Each node's budget is split
among its children by weight. A child's shortfall is redistributed to its siblings, also by weight,
and moves to other branches only when the whole branch is exhausted. A low-resource source therefore
does not change its language's share, nor does a low-resource language change its domain's.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.joins import salted_lookup
from skyledger.llm.sampling import draw
from skyledger.runtime import stage

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` maps each level's column, from the root down, to the weights of its values. Weights
    are normalised over the siblings present in the data. ``overrides`` sets the weight of individual
    nodes, keyed by their path from the root. All other values, including null, use
    ``default_weight``. A weight of 0 excludes the branch.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    Each document is used at most ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]]
    overrides: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        level_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values = [
            *level_weights,
            *self.overrides.values(),
            self.default_weight,
            self.corpus_share,
        ]
        if not all(
            0 <= value < math.inf for value in [*values, self.total_tokens or 0]
        ):
            raise ValueError("weights and budgets must be finite and not negative")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")

    def leaf(self) -> Column:
        """Return a document's root-to-leaf path as an array column."""
        return F.array(*(F.col(level).cast("string") for level in self.weights))

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at ``depth`` (1-based) along ``path``."""
        level_weights = list(self.weights.values())[depth - 1]
        rules = [
            F.when(F.slice(path, 1, depth) == F.array(*map(F.lit, node)), float(weight))
            for node, weight in self.overrides.items()
            if len(node) == depth
        ]
        rules += [
            F.when(path[depth - 1] == name, float(weight))
            for name, weight in level_weights.items()
        ]
        return F.coalesce(*rules, F.lit(float(self.default_weight)))


def estimate_token_count(text: Column | str) -> Column:
    """Estimate tokens as the word count plus one end-of-text token. Null text counts as empty."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long") + 1


def mix_documents(
    documents: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the sampled mixture with all columns of ``documents`` and a 0-based ``epoch``.

    Each leaf's documents are consumed epoch by epoch, with a separate seeded ordering of ``doc_id``
    per epoch. Every document that starts within the leaf's budget is selected, so a leaf exceeds
    its budget by less than one document and no text is truncated. ``tokens`` is the per-row token
    count, clamped to at least 1, and defaults to ``estimate_token_count`` of ``text``.

    Null level values form their own nodes. Rows in a leaf that share a ``doc_id``, including null,
    are all counted and are selected together. An existing ``epoch`` column is replaced, other
    columns pass through, and empty input returns no rows. The result is independent of partitioning.

    Finding each leaf's cutoff shuffles only ids and counts, and never sorts an entire leaf.
    """
    tokens = F.greatest(
        estimate_token_count("text") if tokens is None else tokens.cast("long"),
        F.lit(1),
    )
    path = config.leaf().alias("path")
    token_counts = stage(
        documents.select("doc_id", path, tokens.alias("tokens")), "token-counts"
    )
    leaf_totals = token_counts.groupBy("path").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("n_rows")
    )
    budgets = plan_budgets(stage(leaf_totals, "leaves"), config).select(
        "path",
        "n_rows",
        F.expr("budget div tokens").alias("full_epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest"),
    )
    budgets = stage(budgets, "budgets")
    sort_key = F.struct(
        draw(config.seed, "full_epochs", "doc_id").alias("draw"), "doc_id"
    )
    candidates = salted_lookup(
        token_counts,
        budgets.withColumn("size", budgets["n_rows"]),
        "path",
        F.col("doc_id"),
    )
    cutoffs = budgets.drop("rest").join(
        _find_cutoff_positions(candidates.withColumn("place", sort_key)), "path", "left"
    )

    rows = documents.drop("epoch").select(F.struct("*").alias("row"), "doc_id", path)
    n_copies = F.col("full_epochs") + F.when(sort_key <= F.col("last"), 1).otherwise(0)
    epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies.cast("int") - 1))
    rows_with_cutoffs = salted_lookup(rows, cutoffs, "path", F.col("doc_id"))
    return rows_with_cutoffs.select("row", F.explode(epochs).alias("epoch")).select(
        "row.*", "epoch"
    )


def plan_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer ``budget`` column to per-leaf rows of ``path`` and ``tokens``.

    The budgets sum to the configured total, capped at the tokens available across all leaves.
    """
    depths = range(1, len(config.weights) + 1)
    path = F.col("path")
    is_included = (
        F.array_min(F.array(*(config.weight(path, depth) for depth in depths))) > 0
    )
    available_tokens = F.sum(
        F.when(is_included, F.col("tokens") * config.max_epochs).otherwise(0)
    )
    requested_tokens = F.coalesce(
        F.lit(config.total_tokens), F.floor(F.sum("tokens") * config.corpus_share)
    )
    node_budgets = leaf_totals.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        F.least(requested_tokens, available_tokens).alias("budget")
    )
    for depth in depths:
        children = (
            leaf_totals.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg(available_tokens.alias("supply"))
            .filter(F.col("supply") > 0)
            .withColumn("weight", config.weight(path, depth))
            .withColumn("parent", F.slice(path, 1, depth - 1))
        )
        node_budgets = _allocate_child_budgets(
            children.join(node_budgets.toDF("parent", "pot"), "parent")
        )
    return leaf_totals.join(node_budgets, "path", "left").withColumn(
        "budget", F.zeroifnull("budget")
    )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling, capping each child at its supply."""
    parent_window = Window.partitionBy("parent")
    ascending_window = parent_window.orderBy(F.col("supply") / F.col("weight"), "path")
    descending_window = parent_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    # Each row's candidate fill level (tokens per unit weight) assumes that all siblings with less
    # supply per unit weight are exhausted. The actual level is the maximum candidate.
    remaining_budget = F.col("pot") - F.zeroifnull(
        F.sum("supply").over(ascending_window.rowsBetween(*_PRECEDING_ROWS))
    )
    fill_level = remaining_budget / F.sum("weight").over(descending_window)
    share = F.least(
        F.col("supply").cast("double"),
        F.max("level").over(parent_window) * F.col("weight"),
    )
    # Distribute the tokens lost to rounding with the largest remainder method.
    base_budget = F.floor("share")
    remainder_window = parent_window.orderBy(
        base_budget >= F.col("supply"), base_budget - F.col("share"), "path"
    )
    rank = F.row_number().over(remainder_window)
    extra_token = (rank <= F.col("pot") - F.sum(base_budget).over(parent_window)).cast(
        "long"
    )
    allocations = children.withColumn("level", fill_level).withColumn("share", share)
    return allocations.select("path", (base_budget + extra_token).alias("budget"))


def _find_cutoff_positions(candidates: DataFrame) -> DataFrame:
    """Return the cutoff sort key, ``last``, for each leaf's final partial epoch.

    The cutoff is the last ``place`` that starts within the remaining budget, ``rest``. A leaf's
    rows are bucketed by random draw into about ``sqrt(size)`` ranges. Cumulative token counts
    identify the bucket where the budget runs out, and only that bucket is sorted.
    """
    bucketed = candidates.filter(F.col("rest") > 0).withColumn(
        "range", F.floor(F.col("place.draw") * F.ceil(F.sqrt("size")))
    )

    def get_remaining_budget(order_col: str) -> Column:
        preceding_window = (
            Window.partitionBy("path").orderBy(order_col).rowsBetween(*_PRECEDING_ROWS)
        )
        return F.col("rest") - F.zeroifnull(F.sum("tokens").over(preceding_window))

    cutoff_buckets = (
        bucketed.groupBy("path", "rest", "range")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("rest", get_remaining_budget("range"))
        .filter(F.col("rest").between(1, F.col("tokens")))
        .drop("tokens")
    )
    return (
        bucketed.drop("rest")
        .join(cutoff_buckets, ["path", "range"])
        .withColumn("rest", get_remaining_budget("place"))
        .filter(F.col("rest") > 0)
        .groupBy("path")
        .agg(F.max("place").alias("last"))
    )
