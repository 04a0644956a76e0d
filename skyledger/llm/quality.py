"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training reduces
to a fixed-size linear system, aggregated across all partitions of the labelled data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import text as characters
from skyledger.llm.text import (
    CharacterClasses,
    code_points,
    iter_texts,
    matrix_to_lists,
    lists_to_matrix,
)
from skyledger.runtime import staged

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "plain_ending_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
MIN_QUALITY_SCORE = 0.7

# Number of bins between 0 and 1 used to calibrate the ridge scores.
_SCORE_BINS = 1_000
_ROWS_PER_BATCH = 2_048


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` array over the full text; all zeros for null or blank text."""

    @F.arrow_udf("array<double>")
    def compute_text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CharacterClasses()
        for texts in batches:
            rows = [_compute_statistics(text, classifier) for text in iter_texts(texts)]
            yield matrix_to_lists(
                np.array(rows, float).reshape(len(texts), len(STATISTICS))
            )

    return compute_text_statistics(text)


def _compute_statistics(text: str, classifier: CharacterClasses) -> list[float]:
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    if not lines:
        return [0.0] * len(STATISTICS)
    words = np.fromiter(map(hash, text.split()), np.int64)
    word_counts = np.unique(words, return_counts=True)[1]
    trigrams = np.sort((words[:-2] * 1_000_003 + words[1:-1]) * 1_000_003 + words[2:])

    char_classes = classifier(code_points(f" {text} "))
    is_space = char_classes == characters.SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    preceding_spaces = boundaries[::2]
    word_ends = boundaries[1::2]
    class_counts = np.bincount(char_classes, minlength=len(characters.CLASSES))
    n_non_space = len(char_classes) - class_counts[characters.SPACE]
    n_letters = class_counts[characters.MARK :].sum()
    return [
        np.log1p(len(words)),
        np.log(n_non_space / len(words)),
        np.log(len(words) / len(lines)),
        n_letters / n_non_space,
        class_counts[characters.UPPER] / max(n_letters, 1),
        class_counts[characters.DIGIT] / n_non_space,
        class_counts[characters.PUNCTUATION] / n_non_space,
        (class_counts[characters.SYMBOL] + class_counts[characters.OTHER])
        / n_non_space,
        np.count_nonzero(word_ends - preceding_spaces <= 3) / len(word_ends),
        np.count_nonzero(char_classes[word_ends] >= characters.MARK) / len(word_ends),
        np.log1p(len(word_counts)) / np.log1p(len(words)),
        (word_counts.max() - 1) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on standardised rows."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample ``size`` features for kernel ``exp(-distance ** 2 / (2 * bandwidth ** 2))``."""
        samples = np.random.default_rng(seed).standard_normal((len(centre), size // 2))
        return cls(centre, scale, samples / bandwidth)

    @property
    def size(self) -> int:
        """The number of features: a cosine and a sine for each frequency."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        # Clip outliers so they act as large values instead of falling outside the kernel's range.
        angles = np.clip((rows - self.centre) / self.scale, -6, 6) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def in_parts(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Transform a statistics column in bounded chunks, yielding (row slice, features) pairs."""
        rows = lists_to_matrix(statistics, len(self.centre))
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            chunk = slice(start, start + _ROWS_PER_BATCH)
            yield chunk, self(rows[chunk])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to mean-centred labels, with a probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of high quality from ``text_statistics``; 0 for blank text."""

        @F.arrow_udf("double")
        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                raw_scores = np.empty(len(batch))
                for chunk, z in self.features.in_parts(batch):
                    raw_scores[chunk] = (z * self.weights).sum(axis=1) + self.mean_label
                has_words = lists_to_matrix(batch, len(STATISTICS)).any(axis=1)
                yield pa.array(np.interp(raw_scores, *self.curve) * has_words)

        return score_quality(statistics)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and the ``statistics`` of its ``text``."""
    return documents.select("doc_id", text_statistics("text").alias("statistics"))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to predict ``labels.quality`` (0 or 1) from document statistics.

    ``doc_stats`` is the output of ``compute_document_statistics`` and is joined on ``doc_id``.
    Every labelled row is used for training. Calibration uses leave-one-out scores: the prediction
    for each row had it been excluded from training. Only fixed-size aggregates are collected.

    Null ids, labels other than 0 and 1, and extra columns are ignored. Multiple labels for one id
    are averaged, and duplicate documents count once per occurrence. With a single class, all
    non-blank text is assigned that class; with no labels, it scores 1.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    joined = (
        doc_stats.select("doc_id", "statistics").join(targets, "doc_id").drop("doc_id")
    )
    with staged(joined, "quality-examples") as examples:
        columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
        mean_label, means, stddevs = examples.agg(
            F.coalesce(F.avg("label"), F.lit(1.0)),
            F.array(*(F.zeroifnull(F.avg(column)) for column in columns)),
            F.array(*(F.zeroifnull(F.stddev_pop(column)) for column in columns)),
        ).first()
        # Enforce a minimum scale so that near-constant statistics do not amplify noise.
        scale = np.maximum(stddevs, 0.03)
        features = FourierFeatures.draw(
            np.array(means), scale, n_features, bandwidth, seed
        )
        gram, moments = _normal_equations(examples, features, mean_label)
        # Invert by eigendecomposition: threaded LU hangs after a fork in some OpenBLAS builds.
        inverse = np.linalg.pinv(
            gram + l2_penalty * np.eye(features.size), hermitian=True
        )
        weights = inverse @ moments
        bins = _leave_one_out_bins(examples, features, inverse, weights, mean_label)
    curve = isotonic_curve(*np.array(bins).T) if bins else (np.zeros(1), np.ones(1))
    return QualityModel(features, weights, mean_label, curve)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, with all columns and no shuffle."""
    return documents.filter(model.score(text_statistics("text")) >= min_score)


def isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing least-squares curve to ``positives / counts`` at ascending ``scores``.

    Uses the pool adjacent violators algorithm (PAVA).
    """
    pools: list[tuple[float, float, int]] = []
    for positive, count in zip(positives, counts):
        width = 1
        while pools and pools[-1][0] * count >= positive * pools[-1][1]:
            positive, count, width = map(
                sum, zip(pools.pop(), (positive, count, width))
            )
        pools.append((positive, count, width))
    pooled_positives, pooled_counts, widths = zip(*pools)
    return scores, np.repeat(np.divide(pooled_positives, pooled_counts), widths)


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` from one matrix per partition, summed by row in parallel."""
    shape = (features.size, features.size + 1)

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            targets = batch["label"].to_numpy() - mean_label
            for chunk, z in features.in_parts(batch["statistics"]):
                total += z.T @ np.column_stack([z, targets[chunk]])
        if total.any():
            yield pa.record_batch(
                {"row": np.arange(shape[0]), "sums": matrix_to_lists(total)}
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total, batch["row"].to_numpy(), lists_to_matrix(batch["sums"], shape[1])
            )
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"row": rows, "sums": matrix_to_lists(total[rows])})

    schema = "row long, sums array<double>"
    partials = examples.mapInArrow(compute_partials, schema)
    system = np.zeros(shape)
    for batch in (
        partials.repartition("row")
        .mapInArrow(merge_sums, schema)
        .toArrow()
        .to_batches()
    ):
        system[batch["row"].to_numpy()] = lists_to_matrix(batch["sums"], shape[1])
    return system[:, :-1], system[:, -1]


def _leave_one_out_bins(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    mean_label: float,
) -> list[tuple[float, float, int]]:
    """Bin the leave-one-out scores and return sorted (score, label sum, count) tuples."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, z in features.in_parts(batch["statistics"]):
                labels = batch["label"][chunk].to_numpy()
                leverage = ((z @ inverse) * z).sum(axis=1)
                scores = (z @ weights + mean_label - leverage * labels) / (1 - leverage)
                binned_scores = (
                    np.rint(np.clip(scores, 0, 1) * _SCORE_BINS) / _SCORE_BINS
                )
                yield pa.record_batch({"score": binned_scores, "label": labels})

    scored = examples.mapInArrow(score_partition, "score double, label double")
    return sorted(
        map(tuple, scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect())
    )
