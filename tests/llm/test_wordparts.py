"""SentencePiece encoding against the sentencepiece library. All texts are made up."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tidemark.llm import queries, wordparts


@pytest.fixture(scope="module")
def both():
    with open(queries.piece_model_file(), "rb") as f:
        model = f.read()
    return wordparts.PieceEncoder(model, limit=500), SentencePieceProcessor(model_proto=model)


def ids(encoder, text):
    packed = encoder.encode(text)
    return [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)]


@settings(deadline=None, max_examples=300)
@given(st.text(max_size=40) | st.text("aehnt ▁.,²\n", max_size=60))
def test_ids_equal_the_library(both, text):
    assert ids(both[0], text) == both[1].encode(text)


def test_parts_of_pieces_and_runs(both):
    parts = ["▁", " ", "the", "th", "e", "ing", "  ", "日本", "語", "😀", "<s>", "<0x41>", "\0", "é", "--", "==", "12"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [c * n for c in (" ", "a", "-", "=", "é") for n in range(1, 70)]
    assert all(ids(both[0], text) == both[1].encode(text) for text in texts)


def test_a_place_is_given_up_once(both):
    """Random letters make the search go back often; a long run of them stays quick."""
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    assert ids(both[0], text) == both[1].encode(text)
