"""Texts cut at their spaces and put together again, many at once by Arrow.

Running text repeats its words, so what is done to a word has to be done for the
distinct ones only.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r" (?=\S)")
# A space before white space, as UTF-8 (a few other characters may match too), or at the end.
_NO_CUT = re.compile(rb" (?:[\x00-\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2[\x80\x81]|\xe3\x80\x80|\Z)")
_MARK = b"\xff"  # stands for a space to cut at; no UTF-8 text holds this byte


def _marked(text: bytes) -> bytes:
    """The text with a mark for each space, but for those that white space or nothing follows."""
    if _NO_CUT.search(text):
        return _MARK.join(word.encode() for word in _CUT.split(text.decode()))
    return text.replace(b" ", _MARK)


def _strings(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.string()).to_numpy(zero_copy_only=False)


def distinct_words(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """UTF-8 texts cut before each space that a non-space character follows.

    Returns words, which may repeat a few times; for each word of the texts its place
    among them; and where each text starts and the last one ends.  All words but the
    first of a text begin with their space.
    """
    split = pc.split_pattern(pa.array(map(_marked, texts), pa.binary()), _MARK)
    starts, coded = split.offsets.to_numpy(), split.flatten().dictionary_encode()
    n, codes = len(coded.dictionary), coded.indices.to_numpy().copy()
    first = coded.dictionary.take(pa.array(codes[starts[:-1]]))
    codes[starts[:-1]] = n + np.arange(len(texts))
    spaced = np.zeros(n + len(texts), bool)
    spaced[codes] = True
    others = pc.if_else(pa.array(spaced[:n]), pc.binary_join_element_wise(b" ", coded.dictionary, b""), b"")
    return [*_strings(others), *_strings(first)], codes, starts


def put_together(parts: list[bytes], codes: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """For each text the parts at its codes, joined."""
    _, ends, data = pa.array(parts, pa.binary()).take(pa.array(codes)).buffers()
    ends, data = np.frombuffer(ends, np.int32)[starts].tolist(), data.to_pybytes() if data else b""
    return [data[a:b] for a, b in zip(ends, ends[1:])]
