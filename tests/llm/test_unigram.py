"""Tests for SentencePiece encoding, using a brute-force reference and exact round trips."""

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries, unigram
from skyledger.llm.text import code_points
from skyledger.llm.trie import DoubleArrayTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    prose,
    with_conflicting_columns,
)

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


@pytest.fixture(scope="module")
def model():
    return unigram.load_model()


def make_toy_model(scores: dict[str, float]):
    pieces = ["<unk>", *BYTE_TOKENS, *scores]
    return pieces, unigram.PieceModel.from_pieces(
        pieces, [0] * 257 + [*scores.values()], {0: "?"}
    )


@given(
    st.sets(st.text("abé😀", min_size=1, max_size=5), max_size=40),
    st.text("abcé😀", max_size=30),
)
@settings(deadline=None)
def test_trie_finds_every_key_at_every_position(keys, text):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    matches = DoubleArrayTrie.build(key_to_id).matches(
        code_points(text), np.arange(len(text), 0, -1)
    )
    actual = {match for _, starts, values in matches for match in zip(starts, values)}
    positions = range(len(text))
    assert actual == {
        (n, key_to_id[key])
        for key in keys
        for n in positions
        if text.startswith(key, n)
    }


@pytest.mark.parametrize("letters", ["ab", "ab▁"])
def test_encoding_selects_highest_scoring_segmentation(letters):
    rng = random.Random(0)
    random_pieces = (
        rng.choice("ab▁") + "".join(rng.choices(letters, k=n % 4)) for n in range(40)
    )
    scores = {piece: -rng.uniform(1, 9) for piece in ["a", "b", "▁", *random_pieces]}
    pieces, model = make_toy_model(scores)

    @functools.cache
    def compute_best_score(suffix: str) -> float:
        matching_pieces = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in matching_pieces
            ),
            default=0,
        )

    texts = ["".join(rng.choices("aabb ", k=rng.randint(1, 40))) for _ in range(300)]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        normalized_text = f" {text}".replace(" ", "▁")
        assert "".join(pieces[n] for n in ids) == normalized_text
        assert sum(scores[pieces[n]] for n in ids) == pytest.approx(
            compute_best_score(normalized_text)
        )


def test_long_word_segmentation_is_independent_of_batch(model):
    long_word = "ab" * 300 + "a" * 4_000
    longer_words = [long_word + "a" * extra_length for extra_length in range(1, 20)]
    assert (
        model.encode(pa.array([long_word]))[0]
        == model.encode(pa.array([long_word, *longer_words]))[0]
    )


def test_handles_ties_byte_fallback_and_literal_space_marker():
    pieces, model = make_toy_model({"▁": -1, "a": -1, "aa": -2, "éa": -1})
    (ids,) = model.encode(pa.array(["aaa é▁éa"])).to_pylist()
    expected = "▁ a aa ▁ <0xC3> <0xA9> <0xE2> <0x96> <0x81> éa"
    assert [pieces[n] for n in ids] == expected.split()


@given(st.lists(st.text(), max_size=6))
@settings(deadline=None)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


@pytest.mark.parametrize("stem", ["word", "wörd"])
def test_text_round_trips_when_distinct_words_exceed_search_batch_size(model, stem):
    texts = pa.array([" ".join(f"{stem}{number}" for number in range(120_000))])
    assert model.decode(model.encode(texts)).equals(texts)


def test_documents_round_trip_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), "a" * 20_000, "one"]
    encoded_df = unigram.encode_documents(
        with_conflicting_columns(make_documents(spark, texts), "token_ids"), model
    )
    rows = collect_by_key(encoded_df)
    decoded_rows = collect_by_key(
        unigram.decode_documents(with_conflicting_columns(encoded_df, "text"), model)
    )
    assert [decoded_rows[n].text for n in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in rows.values()
    )
    assert rows[0].token_ids == [] and min(rows[7].token_ids) > 2
    assert unigram.encode_documents(make_documents(spark, []), model).collect() == []


def test_invalid_token_ids_decode_to_placeholders(spark, model):
    rows = [
        (0, None),
        (1, [1, 2]),
        (2, [3 + 0x41, None, -5, 10**6]),
        (None, [3 + 0xFF]),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    actual = dict(unigram.decode_documents(tokens_df, model).collect())
    assert actual == {0: "", 1: "", 2: "A ⁇  ⁇  ⁇ ", None: "�"}


def test_common_words_are_single_pieces(model):
    assert len(model.encode(pa.array(["The quick brown dog"]))[0]) == 4


def test_all_sample_documents_round_trip(spark, sample_dir):
    round_tripped_df = queries.sentencepiece_tokens(spark, sample_dir).filter(
        "round_trip"
    )
    assert (
        round_tripped_df.count()
        == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )
