"""Token ids of pieces: the same as those of the tokenizer, and frequent pieces encoded once."""

from __future__ import annotations

import random

import pytest

from skyledger.llm import token_ids
from tests.llm.test_packing import definition


class Recorder:
    """A tokenizer that keeps the texts it is given."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.texts = tokenizer, []

    def __getattr__(self, name: str):
        def call(texts, **options):
            self.texts += texts
            return getattr(self.tokenizer, name)(texts, **options)

        return call


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_frequent_pieces_stay_known_when_memory_is_full(monkeypatch, name):
    monkeypatch.setattr(token_ids, "MOST_PIECES", 50)
    encoder = token_ids.TokenEncoder(definition(name))
    encoder.encode(["a common beginning " + " ".join(f"x{i}" for i in range(100))], 1)
    encoder.tokenizer = Recorder(encoder.tokenizer)
    encoder.encode(["a common beginning and more"], 1)
    assert "".join(sorted(encoder.tokenizer.texts)) in (" and more", " more and")
    assert len(encoder.known) == 5


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(name):
    random.seed(3)
    letters = "aZé ÑßİŉéПё日,.' \t\n  \x1cĠ</w>#1"  # made up, to meet every kind of piece
    texts = ["".join(random.choices(letters, k=random.randrange(400))) for _ in range(300)]
    encoder = token_ids.TokenEncoder(definition(name))
    for text, ids in zip(texts, encoder.encode(texts, 1)):
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
