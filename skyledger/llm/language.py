"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is an L2-normalised TF-IDF vector over hashed n-grams. The model is trained with
FTRL-Proximal under an elastic-net penalty (McMahan et al., "Ad click prediction", 2013), and its
probabilities are calibrated with temperature scaling (Guo et al., 2017).
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.sampling import draw
from skyledger.llm.text import LOWER, MARK, CharacterClasses, code_points, iter_texts

UNDETERMINED = "und"

_WINDOW = 2**20
_CALIBRATION_STRIDE = 5
# The multipliers of MurmurHash3's 32-bit finaliser.
_MIX = np.uint32(0x85EBCA6B)
_SPREAD = np.uint32(0xC2B2AE35)


@dataclass(frozen=True)
class NgramSpace:
    """Character n-grams of 1 to ``longest`` code points, hashed into ``2 ** bits`` features."""

    longest: int = 3
    bits: int = 18

    @property
    def size(self) -> int:
        """The number of features."""
        return 2**self.bits

    def count(
        self, text: str, char_classes: CharacterClasses
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and counts for the full text; empty if it has no letters.

        The text is lowercased, and each run of non-word characters is collapsed to one separator.
        """
        points = code_points(f" {text.lower()} ")
        categories = char_classes(points)
        if categories.max() < LOWER:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        in_word = categories >= MARK
        points = (points * in_word)[in_word | np.append(True, in_word[:-1])]
        if len(points) <= _WINDOW:
            return np.unique(self._hashes(points, 0), return_counts=True)
        windows = (
            self._hashes(points, start) for start in range(0, len(points), _WINDOW)
        )
        counts = sum(np.bincount(window, minlength=self.size) for window in windows)
        return np.flatnonzero(counts), counts[counts > 0]

    def _hashes(self, points: np.ndarray, start: int) -> np.ndarray:
        """Return the feature indices of the n-grams that begin in the window at ``start``."""
        state = np.ones(min(_WINDOW, len(points) - start), np.uint32)
        hashes = []
        for offset in range(start, start + self.longest):
            next_points = points[offset : offset + _WINDOW]
            state = (state[: len(next_points)] + next_points) * _MIX
            state ^= state >> 15
            hashes.append(state * _SPREAD >> (32 - self.bits))
        return np.concatenate(hashes)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning-rate schedule, elastic-net penalties and number of epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3


class Example(NamedTuple):
    """A labelled example: feature indices, their TF-IDF values and the language index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends on features and languages, not corpus size.

    ``weights`` has one row per feature in ``active``; regularisation left all other rows at zero.
    """

    languages: tuple[str, ...]
    space: NgramSpace
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted language (``lang_pred``) and probability (``score``).

        The prediction uses the full text and no other input. Null texts and texts with no letters
        return ``und`` with score 0, as does every text if the model has no languages. Ties are
        broken alphabetically by language name.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            char_classes = CharacterClasses()
            feature_to_row = np.full(self.space.size, -1)
            feature_to_row[self.active] = np.arange(len(self.active))
            weights = np.pad(self.weights / self.temperature, ((0, 1), (0, 0)))

            def predict(text: str) -> tuple[str, float]:
                features, counts = self.space.count(text, char_classes)
                if not (len(features) and self.languages):
                    return UNDETERMINED, 0.0
                values = _tf_idf(features, counts, self.idf)
                probs = _softmax(
                    values @ weights.take(feature_to_row.take(features), axis=0)
                )
                return self.languages[probs.argmax()], float(probs.max())

            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            for texts in batches:
                yield pa.array(list(map(predict, iter_texts(texts))), result_type)

        return identify_language(text)


def fit_language_model(
    documents: DataFrame,
    space: NgramSpace = NgramSpace(),
    ftrl: FtrlConfig = FtrlConfig(),
    max_examples: int = 8_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``text``, using ``lang`` as the label.

    Document frequencies are computed over all labelled rows. The weights are fitted on a stratified
    sample of at most ``max_examples`` rows, sampled by ``doc_id`` with an equal quota per language.
    A fifth of the sample is held out to calibrate the temperature.

    Rows with a null ``lang`` or no letters are skipped, the sample is deduplicated, and other
    columns are ignored. Empty input produces a model with no languages.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select(
        "doc_id", "text", "lang"
    )
    idf = _inverse_document_frequencies(labelled, space)
    sample = _sample_features(labelled, space, max_examples, seed)
    languages = tuple(sorted(set(sample["lang"].to_pylist())))

    training = []
    calibration = []
    lang_counts = Counter()
    dedup_keys = zip(sample["lang"].to_pylist(), sample["digest"].to_pylist())
    for (language, _), row in {key: row for row, key in enumerate(dedup_keys)}.items():
        features, counts = (
            sample[name][row].values.to_numpy() for name in ("features", "counts")
        )
        lang_counts[language] += 1
        split = training if lang_counts[language] % _CALIBRATION_STRIDE else calibration
        split.append(
            Example(features, _tf_idf(features, counts, idf), languages.index(language))
        )

    weights = train_ftrl(training, (space.size, len(languages)), ftrl, seed)
    logits = np.array(
        [example.values @ weights[example.features] for example in calibration]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration])
    )
    active = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(languages, space, idf, active, weights[active], temperature)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts with no letters are always
    dropped. If the model has no languages, all other texts are kept. Preserves all columns and does
    not shuffle.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify("text")
    allowed = [name for name in languages or model.languages if name != UNDETERMINED]
    return documents.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def train_ftrl(
    examples: list[Example], shape: tuple[int, int], ftrl: FtrlConfig, seed: int
) -> np.ndarray:
    """Train softmax weights of shape (features, languages) for ``ftrl.epochs`` shuffled epochs."""
    linear_acc = np.zeros(shape, np.float32)
    squared_acc = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -ftrl.l1, ftrl.l1)
        return -soft_thresholded / ((ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2)

    rng = np.random.default_rng(seed)
    for _ in range(ftrl.epochs):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            z, n = linear_acc.take(features, axis=0), squared_acc.take(features, axis=0)
            weights = compute_weights(z, n)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_acc[features] = new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / ftrl.alpha
            linear_acc[features] = z + gradient - sigma * weights
    return compute_weights(linear_acc, squared_acc)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Targets are Laplace-smoothed so that a perfectly classified sample does not make the model
    overconfident.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    low, high = 0.02, 50.0
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return values / np.sqrt(values @ values)


def _inverse_document_frequencies(
    documents: DataFrame, space: NgramSpace
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the document count.
        char_classes = CharacterClasses()
        freqs = np.zeros(space.size + 1, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                features, _ = space.count(text, char_classes)
                freqs[features] += 1
                freqs[-1] += len(features) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(freqs), "texts": freqs[freqs > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(space.size + 1)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_features(
    labelled: DataFrame, space: NgramSpace, limit: int, seed: int
) -> pa.Table:
    @F.arrow_udf("features array<int>, counts array<int>")
    def count_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = CharacterClasses()
        result_type = pa.struct(
            dict.fromkeys(("features", "counts"), pa.list_(pa.int32()))
        )
        for texts in batches:
            ngram_counts = (
                space.count(text, char_classes) for text in iter_texts(texts)
            )
            yield pa.array(
                [tuple(np.array(pair, np.int32)) for pair in ngram_counts], result_type
            )

    # The sample can contain at most ``limit`` languages, which bounds the broadcast size.
    lang_counts = (
        labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(limit)
    )
    quota = limit / max(lang_counts.count(), 1)
    return (
        labelled.join(F.broadcast(lang_counts), "lang")
        .withColumn("place", draw(seed, "doc_id") * F.col("count"))
        .filter((F.col("place") < quota) & F.col("text").rlike(r"\p{L}"))
        .withColumns({"digest": F.xxhash64("text"), "n": count_ngrams("text")})
        .orderBy("place", "lang", "digest")
        .limit(limit)
        .select("lang", "digest", "n.features", "n.counts")
        .toArrow()
    )
