"""Words of texts encoded once each, against the tokenizer's own ids of whole texts."""

import os
import random
import struct

import pytest

from coursesight.llm.byte_pairs import BytePairs, rank_path
from coursesight.llm.tokens import Encoder, tokenizer_path
from coursesight.llm.words import distinct_words, put_together

needs_files = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Texts made up for the test from these, with all kinds of white space, signs and letters.
PARTS = ["a", "Th", "é", "ß", "강", "初", "😀", "12", "²", "½", "ª", "×", "ǅ", "́", "٣", "'s", "'", ".", ",", "$$", "_", "\n", "\n\n", "\t", "\r",
         "\x1c", "\x85", " ", "　", "\x00", " ", " ", " ", "  ", "<|endoftext|>"]


def odd_texts(n: int) -> list[str]:
    pick = random.Random(1)
    return ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(n)] + ["", "x" * 100 + " " + "y" * 100]


def test_texts_are_put_together_from_distinct_words():
    texts = [text.encode() for text in [*odd_texts(2000), "one two " * 500]]
    words, codes, starts = distinct_words(texts)
    assert put_together([word.encode() for word in words], codes, starts) == texts
    words, codes, _ = distinct_words([b"one two " * 500 + b"one"] * 10)
    assert len(codes) == 10_010 and len(words) < 20


@needs_files
def test_ids_are_those_of_the_whole_tokenizer():
    own = Encoder(tokenizer_path(None))
    texts = odd_texts(5000)
    found = [ids for i in range(0, len(texts), 700) for ids in own.encode([text.encode() for text in texts[i:i + 700]])]
    for text, ids in zip(texts, found, strict=True):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert own.encode([]) == [] and own.encode([None]) == [b""]


@needs_files
def test_a_piece_known_from_another_word_is_not_contracted_again(monkeypatch):
    own, contracted = BytePairs(rank_path(None)), []
    contract = own.contract
    monkeypatch.setattr(own, "contract", lambda pieces: contracted.extend(pieces) or contract(pieces))
    own.encode(["x qwzrty"])
    own.encode(["x qwzrty, qwzrty."])
    assert contracted.count(b" qwzrty") == 1
