"""Text scoring with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with one end token. They are
left-padded with start tokens to provide context for the first words.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.hash_arrays import (
    HashArrays,
    MappedArrays,
    partition_bits,
    hash_rows,
    locate,
    downcast_counts,
)
from skyledger.llm.ngram_counts import BLOCK_SCHEMA, Level, store_levels, to_blocks
from skyledger.llm.routing import MESSAGE_SCHEMA, FetchedArrays, Router
from skyledger.llm.text import byte_slices
from skyledger.runtime import scratch_folder, stage, staged
from skyledger.sources import files

# The largest model that each executor memory-maps in full: about 10 GB on disk.
MAX_MAPPED_ENTRIES = 2_000_000_000

_MANIFEST = "model.json"
_START, _FIRST_WORD = 1, 2
# Used when the counts of counts are too sparse or irregular to give valid discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BYTES_AT_ONCE = 2**21
_TOKENS_PER_BATCH = 2**19
# For larger models, each task maps about 1 / _TASKS_PER_EXECUTOR of the per-executor limit.
_TASKS_PER_EXECUTOR = 16
_SCORES_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "perplexity": pa.float64(),
    }
)

_Counts = MappedArrays | FetchedArrays


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: distinct ``hashes``, plus each token's hash and text indices."""

    hashes: np.ndarray
    indices: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        # A trailing space makes the split emit a final empty string, which is the end token.
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        separator = " "
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(lowercased, "", separator)
        )
        words = pc.ascii_split_whitespace(terminated)
        encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        text_indices = words.value_parent_indices().to_numpy()
        return cls(
            np.fromiter(hashes, np.uint64), encoded.indices.to_numpy(), text_indices
        )

    def padded(self, ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids with start padding before each text, and real token positions."""
        positions = np.arange(len(self.texts)) + (self.texts + 1) * (order - 1)
        stream = np.full(positions[-1] + 1, _START, downcast_counts(ids).dtype)
        stream[positions] = downcast_counts(ids)[self.indices]
        return stream, positions


@dataclass(frozen=True)
class Vocabulary:
    """The id and count of every training token; unknown tokens have id 0."""

    table: HashArrays
    shards: frozenset[int]
    distinct: int
    tokens: int


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a trained model in the shared folder. Only this metadata is sent to tasks."""

    vocabulary: Vocabulary
    levels: tuple[Level, ...]

    @property
    def entries(self) -> int:
        """The number of stored words and n-grams, at about five bytes each."""
        return self.vocabulary.distinct + sum(
            sum(level.tally[1:]) for level in self.levels
        )

    @property
    def tables(self) -> tuple[tuple[HashArrays, frozenset[int]], ...]:
        """The vocabulary table at index 0, then the n-gram tables indexed by n-gram length."""
        return tuple(
            (part.table, part.shards) for part in (self.vocabulary, *self.levels)
        )

    def score(self, text: Column | str) -> Column:
        """Score each full text without a shuffle by memory-mapping the model on every executor.

        Returns a struct in which ``score`` is the log10 probability and ``perplexity`` is the
        per-token perplexity. ``n_tokens`` includes the end token, ``n_known`` counts tokens seen in
        training, and ``base_score`` is the log10 probability under an add-one unigram baseline.
        Null text is treated as empty, so it has one token. All out-of-vocabulary words share one
        id.
        """

        @F.arrow_udf(from_arrow_schema(pa.schema(_SCORES_TYPE)))
        def score_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = [MappedArrays(*table) for table in self.tables]
            for texts in batches:
                for chunk in byte_slices(texts, _BYTES_AT_ONCE):
                    yield self.score_tokens(
                        _Tokens.of(texts[chunk]), tables[0], tables[1:]
                    )

        return score_text(text)

    def score_tokens(
        self, tokens: _Tokens, vocab_table: _Counts, ngram_tables: list[_Counts]
    ) -> pa.Array:
        """Compute ``score`` structs for tokenised texts from the task's local count tables."""
        ids, counts = vocab_table.lookup(tokens.hashes)
        context_size = len(self.levels) - 1
        stream, positions = tokens.padded(ids, len(self.levels))
        starts = range(0, len(stream) - context_size, _TOKENS_PER_BATCH)
        windows = (
            stream[start : start + _TOKENS_PER_BATCH + context_size] for start in starts
        )
        probs = np.concatenate(
            [self._chances(window, ngram_tables) for window in windows]
        )
        base_log_probs = np.log10(
            (counts + 1) / (self.vocabulary.tokens + self.vocabulary.distinct + 1)
        )

        n_tokens = np.bincount(tokens.texts)
        n_known, base_score, score = (
            np.add.reduceat(values, n_tokens.cumsum() - n_tokens)
            for values in (
                (counts > 0).astype(np.int64)[tokens.indices],
                base_log_probs[tokens.indices],
                np.log10(probs[positions - context_size]),
            )
        )
        columns = [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]
        return pa.StructArray.from_arrays(columns, fields=list(_SCORES_TYPE))

    def _chances(self, stream: np.ndarray, ngram_tables: list[_Counts]) -> np.ndarray:
        """Return the probability of each token in ``stream`` that has a full preceding context."""
        n_targets = len(stream) - len(self.levels) + 1
        probs = np.full(n_targets, 1 / (self.vocabulary.distinct + 1))
        total, n1, n2, *n3_plus = self.levels[0].tally
        context = np.array([[total], [n1], [n2], [sum(n3_plus)]], float)
        for length, (level, table) in enumerate(
            zip(self.levels, ngram_tables), start=1
        ):
            stats = table.lookup(_ngram_hashes(stream, length))
            count = stats[0, -n_targets:]
            discounts = np.array([0, *estimate_discounts(*level.tally[1:5])])
            discounted = count - discounts[np.minimum(count, 3).astype(np.int64)]
            backoff_mass = (
                discounts[1] * context[1]
                + discounts[2] * context[2]
                + discounts[3] * context[3]
            )
            np.divide(
                discounted + backoff_mass * probs,
                context[0],
                out=probs,
                where=context[0] > 0,
            )
            context = stats[1:, -n_targets - 1 : -1]
        return probs


def _ngram_hashes(stream: np.ndarray, length: int) -> np.ndarray:
    return hash_rows(np.lib.stride_tricks.sliding_window_view(stream, length).T)


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4."""
    count_freqs = (n1, n2, n3, n4)
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    discounts = tuple(
        k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def fit_kneser_ney(
    documents: DataFrame,
    order: int = 3,
    shard_size: int = 2_000_000,
    folder: str | None = None,
) -> KneserNeyModel:
    """Fit and save an unpruned n-gram model on the full ``text`` of every row.

    The model is written to ``folder``, which must not exist and defaults to a path under the shared
    folder. Each shard holds up to about ``shard_size`` entries. Tasks need roughly 100 bytes of
    memory per entry, and larger shards make the shuffle data more compact. The saved model takes
    about five bytes per n-gram.

    Null text is treated as empty, duplicate rows are all counted, and other columns are ignored.
    Empty input produces a model in which every token is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = files.qualify_path(spark, folder or scratch_folder(spark, "kneser-ney"))
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    vocabulary = _store_vocabulary(texts, folder, shard_size)
    shard_bits = partition_bits(vocabulary.tokens, shard_size)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_table = MappedArrays(vocabulary.table, vocabulary.shards)
        for tokens in _tokenise_batches(batches, 3 * shard_size):
            stream, positions = tokens.padded(
                vocab_table.lookup(tokens.hashes)[0], order
            )
            word_ids = [stream[positions - lag] for lag in reversed(range(order))]
            yield to_blocks(word_ids, [np.ones(len(positions), np.uint8)], shard_bits)

    blocks = texts.mapInArrow(count_ngrams, from_arrow_schema(BLOCK_SCHEMA))
    model = KneserNeyModel(
        vocabulary, tuple(store_levels(blocks, order, shard_bits, folder))
    )
    filesystem, path = locate(f"{folder}/{_MANIFEST}")
    with filesystem.open_output_stream(path) as manifest:
        manifest.write(json.dumps(asdict(model), default=sorted).encode())
    return model


def load_kneser_ney(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model saved by ``fit_kneser_ney`` from ``folder``, even if it has since been moved."""
    folder = files.qualify_path(spark, folder)
    filesystem, path = locate(f"{folder}/{_MANIFEST}")
    with filesystem.open_input_stream(path) as manifest:
        metadata = json.loads(manifest.read())

    def parse_entry(entry: dict) -> dict:
        prefix = f"{folder}/{entry['table']['prefix'].rpartition('/')[2]}"
        table = HashArrays(**entry["table"] | {"prefix": prefix})
        return entry | {"table": table, "shards": frozenset(entry["shards"])}

    levels = tuple(Level(**parse_entry(level)) for level in metadata["levels"])
    return KneserNeyModel(Vocabulary(**parse_entry(metadata["vocabulary"])), levels)


def score_documents(
    documents: DataFrame,
    model: KneserNeyModel,
    max_mapped_entries: int = MAX_MAPPED_ENTRIES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``model.score`` fields for its ``text``.

    A model of up to ``max_mapped_entries`` is memory-mapped by every executor. For larger models,
    n-grams are shuffled to tasks that each map one partition of the model. Both strategies give the
    same scores. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    if model.entries <= max_mapped_entries:
        scored = texts.select("doc_id", model.score("text").alias("rated"))
    else:
        part_bits = partition_bits(
            model.entries * _TASKS_PER_EXECUTOR, max_mapped_entries
        )
        scored = _score_by_shuffle(texts, model, Router(model.tables, part_bits))
    return scored.select("doc_id", "rated.*")


def _score_by_shuffle(
    texts: DataFrame, model: KneserNeyModel, router: Router
) -> DataFrame:
    """Score chunks of texts with two distributed lookups: word ids, then n-gram counts."""

    def prepare_chunk(
        chunk: pa.Table, responses: pa.Table
    ) -> tuple[_Tokens, FetchedArrays, dict]:
        tokens = _Tokens.of(chunk["text"].combine_chunks())
        vocab_table = FetchedArrays(responses, 0, tokens.hashes)
        stream, _ = tokens.padded(
            vocab_table.lookup(tokens.hashes)[0], len(model.levels)
        )
        lengths = range(1, len(model.levels) + 1)
        return (
            tokens,
            vocab_table,
            {length: _ngram_hashes(stream, length) for length in lengths},
        )

    def request_word_ids(key: tuple, chunk: pa.Table) -> pa.Table:
        tokens = _Tokens.of(chunk["text"].combine_chunks())
        return router.requests(key[0].as_py(), 0, tokens.hashes)

    def request_ngrams(key: tuple, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        hashes_by_length = prepare_chunk(chunk, responses)[2].items()
        return pa.concat_tables(
            router.requests(key[0].as_py(), *item) for item in hashes_by_length
        )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, vocab_table, hashes_by_length = prepare_chunk(chunk, responses)
        ngram_tables = [
            FetchedArrays(responses, *item) for item in hashes_by_length.items()
        ]
        scores = model.score_tokens(tokens, vocab_table, ngram_tables)
        return pa.table({"doc_id": chunk["doc_id"], "rated": scores})

    chunks = _assign_chunks(texts).groupBy("piece")
    ids = stage(
        router.answers(chunks.applyInArrow(request_word_ids, MESSAGE_SCHEMA)),
        "word-ids",
    )
    requests = chunks.cogroup(ids.groupBy("piece")).applyInArrow(
        request_ngrams, MESSAGE_SCHEMA
    )
    grouped_responses = ids.unionByName(router.answers(requests)).groupBy("piece")
    output_schema = from_arrow_schema(
        pa.schema({"doc_id": pa.int64(), "rated": _SCORES_TYPE})
    )
    return chunks.cogroup(grouped_responses).applyInArrow(score_chunk, output_schema)


def _assign_chunks(texts: DataFrame) -> DataFrame:
    """Assign rows to chunks of a few megabytes by row id hash, so duplicates do not cause skew.

    The row ids are materialised first, so chunk assignments are stable across task retries.
    """
    with_row_ids = stage(
        texts.withColumn("row", F.monotonically_increasing_id()), "texts"
    )
    (n_bytes,) = with_row_ids.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))) + F.count("*")
    ).first()
    chunk_id = F.pmod(F.xxhash64("row"), F.lit(n_bytes // _BYTES_AT_ONCE + 1))
    return with_row_ids.select(chunk_id.alias("piece"), "doc_id", "text")


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[_Tokens]:
    for batch in batches:
        for chunk in byte_slices(batch["text"], max_bytes):
            yield _Tokens.of(batch["text"][chunk])


def _store_vocabulary(texts: DataFrame, folder: str, shard_size: int) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenise_batches(batches, 3 * shard_size):
            columns = {
                "word": tokens.hashes.view(np.int64),
                "uses": np.bincount(tokens.indices),
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(count_words, "word long, uses long")
    with staged(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    ) as words:
        vocab_size, n_tokens = words.agg(
            F.count("*"), F.zeroifnull(F.sum("uses"))
        ).first()
        table = HashArrays(
            f"{folder}/words",
            partition_bits(2 * vocab_size, shard_size),
            2,
            stored_bits=64,
        )

        def write_shard(key: tuple, rows: pa.Table) -> pa.Table:
            shard = key[0].as_py()
            hashes = rows["word"].to_numpy().view(np.uint64)
            sort_indices = np.argsort(hashes)
            counts = rows["uses"].to_numpy()[sort_indices]
            # Give frequent words small ids so they can be stored compactly.
            ranks = np.argsort(np.argsort(-counts, kind="stable"))
            ids = _FIRST_WORD + (ranks << table.shard_bits) + shard
            table.write(shard, hashes[sort_indices], [ids, counts])
            return pa.table({"shard": [shard]})

        shard = F.shiftright(F.shiftrightunsigned("word", 1), 63 - table.shard_bits)
        written = (
            words.withColumn("shard", shard)
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long")
        )
        return Vocabulary(
            table,
            frozenset(row.shard for row in written.collect()),
            vocab_size,
            n_tokens,
        )
