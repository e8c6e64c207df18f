"""Byte-pair queries against a library that does the same, and there and back."""

import os

import numpy as np
import pytest

from coursesight.llm import byte_pairs as bp

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = ["", " ", "  ", " a", "a ", "a  b", "\n\n x", "dogs' we'll 's", "　 x 你好世界 \U0001f600", "<|endoftext|> text",
       "a\x1cb \x1c c", "x" * 2500, "aaab" * 200, "é ​", "...  !!", "foo,) 12,a1", "Straße, Été! 3½ ภาษาไทย", "word " * 3000]


@pytest.fixture(scope="module")
def reference():
    import tiktoken

    ranks = bp.byte_pairs(bp.rank_path(None)).ranks
    return tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library_and_decode_to_the_text(spark, reference):
    rows = [(i, text, "clash", i) for i, text in enumerate([*ODD, None, "twice", "twice"])] + [(None, "no id", None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded long").repartition(3)
    encoded = bp.encode_texts(texts, decoded="decoded")
    found, alone = encoded.collect(), bp.decode_ids(encoded.drop("decoded")).collect()
    assert len(found) == len(alone) == len(rows)
    text_of = {row[0]: row[1] or "" for row in rows}
    for row, again in zip(found, alone):
        assert row.ids == reference.encode_ordinary(text_of[row.doc_id])
        assert bytes(row.decoded).decode() == bytes(again.decoded).decode() == text_of[row.doc_id]


def test_merges_that_make_a_smaller_rank_go_first(tmp_path):
    """Joining two tokens can give a token older than either; it must be taken before other pairs."""
    import base64

    import tiktoken

    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"abc", b"ab", b"abcab", b"ca"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    own = bp.BytePairs(str(path))
    library = tiktoken.Encoding("own", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = ["abab", "abcabc", "cabcab", "aabbcc", "bcabcaab" * 5]
    assert [np.frombuffer(b"".join(ids), "<i4").tolist() for ids in own.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_forgetting_words_changes_nothing(monkeypatch, reference):
    monkeypatch.setattr(bp, "_REMEMBERED", 3)
    own = bp.BytePairs(bp.rank_path(None))
    for text in ("one two three four five six", "six five four three two one", "one" * 40 + " one"):
        words, = own.encode([text])
        ids = np.frombuffer(b"".join(words), "<i4")
        assert ids.tolist() == reference.encode_ordinary(text)
        assert own.decode([own.runs(ids)]) == own.decode([words]) == [text.encode()]


def test_no_texts(spark):
    assert bp.decode_ids(bp.encode_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
