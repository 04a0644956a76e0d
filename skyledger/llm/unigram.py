"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces that maximise the total log score. A space is prepended to the
text, spaces match the pieces' whitespace marker, and out-of-vocabulary characters use byte
fallback. No normalisation is applied, so decoding reproduces the original text exactly.
"""

import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import byte_slices, code_points, iter_texts, iter_run_slices
from skyledger.llm.trie import DoubleArrayTrie

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
DEFAULT_MODEL = "piece_bpe_32k.model"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_BYTES_AT_ONCE = 2**19
# With fewer segments than this, a vectorised step is slower than a plain loop.
_MIN_VECTORISED_SEGMENTS = 8
_ROWS_PER_BATCH = 2**12
_SPACE_CODE = ord(" ")


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed for matching. It is about 1 MB and is serialised with each task."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    spans_words: bool

    @classmethod
    def from_pieces(
        cls, pieces: Sequence[str], scores: Sequence[float], special: dict[int, str]
    ) -> "PieceModel":
        """Build a model from pieces ordered by id, which must include ``<0x00>`` to ``<0xFF>``.

        ``special`` maps the ids of special tokens that the encoder never emits, such as ``<s>``,
        to their decoded text.
        """
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special
        }
        byte_ids = [ids.pop(f"<0x{byte:02X}>", None) for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        vocab = {
            piece.replace(WORD_BOUNDARY_MARKER, " "): piece_id
            for piece, piece_id in ids.items()
        }
        surfaces = [
            special.get(i, p.replace(WORD_BOUNDARY_MARKER, " ")).encode()
            for i, p in enumerate(pieces)
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        return cls(
            DoubleArrayTrie.build(vocab),
            np.array(scores, float),
            np.array(byte_ids, np.int32),
            pa.array([*surfaces, UNKNOWN_SURFACE.encode()]),
            spans_words=any(re.search("[^ ] ", piece) for piece in vocab),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, segmenting each distinct word only once."""
        texts = texts.cast(pa.string()).fill_null("")
        padded = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, text_starts = _get_bytes_and_offsets(padded)
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_word_start[1:-1] = (data[1:] == _SPACE_CODE) & (data[:-1] != _SPACE_CODE)
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = map(pa.py_buffer, (word_starts, data))
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, *buffers
        ).dictionary_encode()
        chunks = (
            words.dictionary[rows]
            for rows in byte_slices(words.dictionary, _BYTES_AT_ONCE)
        )
        encoded = pa.chunked_array(
            map(self._encode_words, chunks), pa.list_(pa.int32())
        )
        ids = encoded.combine_chunks().take(words.indices)
        offsets = ids.offsets.take(np.searchsorted(word_starts, text_starts))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.scores)
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(0, _list_lengths(token_ids).cumsum()).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        return pa.array(
            [text.removeprefix(" ") for text in iter_texts(joined)], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, word_starts = _get_bytes_and_offsets(words)
        char_codes = code_points(data.tobytes().decode())
        lengths = pc.utf8_length(words).to_numpy()
        max_lengths = np.repeat(lengths.cumsum(), lengths) - np.arange(len(char_codes))

        # ``lattice`` holds the pieces that end at each character, longest first.
        fallback_id = len(self.scores)
        empty_id = len(self.scores) + 1
        lattice = np.full(
            (len(char_codes), self.trie.longest), empty_id, np.min_scalar_type(empty_id)
        )
        lattice[:, -1] = fallback_id
        max_ends = np.arange(len(char_codes))
        for length, starts, ids in self.trie.matches(char_codes, max_lengths):
            max_ends[starts] = ends = starts + (length - 1)
            lattice[ends, -length] = ids
        scores = np.append(
            self.scores, [self.scores.min() - _FALLBACK_PENALTY, -np.inf]
        )
        path_ids = _viterbi(lattice, max_ends, scores)

        is_lead_byte = (data & 0xC0) != 0x80
        id_per_byte = path_ids.take(is_lead_byte.cumsum() - 1)
        is_fallback = id_per_byte == fallback_id
        token_starts = np.flatnonzero(
            is_fallback | (is_lead_byte & (id_per_byte != empty_id))
        )
        ids = np.where(
            is_fallback[token_starts],
            self.byte_ids[data[token_starts]],
            id_per_byte[token_starts],
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, word_starts).astype(np.int32), ids
        )


def _viterbi(
    lattice: np.ndarray, max_ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the best-path piece id ending at each character, or ``len(scores) - 1`` if none does.

    ``max_ends`` is the end position of the longest piece starting at each character. The lattice
    splits into independent segments at boundaries that no piece crosses. The search is vectorised
    across segments, one character per step. The few longest segments are searched individually.
    """
    size, max_length = lattice.shape
    ends = np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(size))
    starts = np.append(0, ends + 1)[:-1]
    path_ids = np.full(size, len(scores) - 1, lattice.dtype)
    by_length = np.argsort(ends - starts)
    batched = np.sort(by_length[:-_MIN_VECTORISED_SEGMENTS])
    unbatched = by_length[-_MIN_VECTORISED_SEGMENTS:]
    for segment in map(slice, starts[unbatched], ends[unbatched] + 1):
        pos, columns = _viterbi_single_segment(lattice[segment], scores)
        path_ids[segment][pos] = lattice[segment][pos, columns]
    starts, ends = starts[batched], ends[batched]

    best_scores = np.zeros(size)
    best_lengths = np.zeros(size, np.int64)
    pos, end_pos, offset = starts, ends, 0
    while len(pos):
        lengths = np.arange(min(offset + 1, max_length), 0, -1)
        totals = scores.take(lattice[pos, -len(lengths) :])
        # A piece at the start of its segment has no prefix score to add.
        with_prefix = slice(1 if offset < max_length else 0, None)
        totals[:, with_prefix] += best_scores.take(pos[:, None] - lengths[with_prefix])
        best_cols = totals.argmax(axis=1)
        best_scores[pos], best_lengths[pos] = (
            totals[np.arange(len(pos)), best_cols],
            lengths[best_cols],
        )
        active = np.flatnonzero(pos < end_pos)
        pos = pos[active] + 1
        end_pos = end_pos[active]
        offset = offset + 1

    pos, start_pos = ends, starts
    while len(pos):
        path_ids[pos] = lattice[pos, -best_lengths[pos]]
        pos = pos - best_lengths[pos]
        active = np.flatnonzero(pos >= start_pos)
        pos, start_pos = pos[active], start_pos[active]
    return path_ids


def _viterbi_single_segment(
    lattice: np.ndarray, scores: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the row and column indices of the best path through one segment's lattice."""
    size, max_length = lattice.shape
    recent_scores = deque([0.0] * max_length, maxlen=max_length)
    backpointers = []
    for start in range(0, size, _ROWS_PER_BATCH):
        for row in scores.take(lattice[start : start + _ROWS_PER_BATCH]).tolist():
            totals = list(map(add, row, recent_scores))
            recent_scores.append(best_score := max(totals))
            backpointers.append(totals.index(best_score))
    path, pos = [], size - 1
    while pos >= 0:
        path.append(pos)
        pos -= max_length - backpointers[pos]
    return path, [backpointers[pos] for pos in path]


def _get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's bytes and zero-based offsets, including the final end offset."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def load_model(path: str | None = None) -> PieceModel:
    """Read a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram models store log probabilities, which are used unchanged. BPE models store only negated
    merge ranks, which are converted to log probabilities using Zipf's law. Token ids keep their
    meaning, but the segmentation may differ from standard BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(processor.get_piece_size()))
    scores = np.array(processor.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / (1 + np.minimum(np.abs(scores), len(ids)))
        scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
    special = {i: "" for i in ids if processor.is_control(i) or processor.is_unused(i)}
    special[processor.unk_id()] = UNKNOWN_SURFACE
    return PieceModel.from_pieces(processor.id_to_piece(ids), scores, special)


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each row's full ``text``, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    The ids are decoded in the same pass, and ``round_trip`` is true if the result matches the text.

    Null or empty text produces no tokens. Literal whitespace markers and special token names are
    treated as ordinary text. Ties between segmentations are broken by the longest final piece.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows. No
    shuffle is required.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in byte_slices(batch["text"], _BYTES_AT_ONCE):
                doc_ids, texts = batch[chunk].columns
                ids = model.encode(texts)
                columns = [
                    doc_ids,
                    ids,
                    _list_lengths(ids),
                    pc.equal(model.decode(ids), texts),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "token_ids", "n_tokens", "round_trip"]
                )

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(
        encode_partition,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists and control tokens decode to empty strings, null or unknown ids to ``⁇``
    surrounded by spaces, and invalid UTF-8 byte sequences to U+FFFD. Other columns are ignored.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_run_slices(
                _list_lengths(batch["token_ids"]).cumsum() // _BYTES_AT_ONCE
            ):
                doc_ids, ids = batch[chunk].columns
                yield pa.record_batch([doc_ids, model.decode(ids)], ["doc_id", "text"])

    rows = encoded.select(F.col("doc_id").cast("long"), "token_ids")
    return rows.mapInArrow(decode_partition, "doc_id long, text string")
