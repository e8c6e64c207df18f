"""Token ids of whole texts, encoded inside tasks with a byte-level BPE tokenizer.

The tokenizer's split pattern always starts a new token at a space that a
non-space character follows.  A text can therefore be cut there, and each distinct
word encoded once and remembered: running text repeats its words, so most of it is
encoded by lookup.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from itertools import islice

import numpy as np

from coursesight.llm.words import distinct_words, put_together

TOKENIZER_FILE = "byte_bpe_50k.json"

# What the split pattern makes of Latin letters, digits, signs and line feeds.  Other characters,
# and apostrophes, which may start a token of several letters, are left to the tokenizer.
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|\n+(?!\S)|\n").findall
_REMEMBERED_WORDS = 800_000   # about 140 MB
_LONGEST_REMEMBERED = 48      # characters
_TOGETHER = 1000              # words encoded at once; the tokenizer's own records of them are large


def _byte_signs() -> dict[int, str]:
    """How byte-level vocabularies write each byte: most as themselves, the others as signs from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_SIGNS = _byte_signs()


def tokenizer_path(path: str | None) -> str:
    """The given tokenizer file, or the default one in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers; a word has the space before it, if there is one.

    A missing word must be a single one to the split pattern.
    """

    def __init__(self, known, tokenize):
        super().__init__(known)
        self.tokenize = tokenize

    def __missing__(self, word: str) -> bytes:
        signs = f"Ġ{word[1:]}" if word[0] == " " and word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        ids = [token.id for token in self.tokenize(signs)]
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class Encoder:
    """Encodes UTF-8 texts as the library does by default: strings of special tokens get their own ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.line_feed, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.words = _Words({"": b""}, self.tokenizer.model.tokenize)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; none for null."""
        if not texts:
            return []
        whole = {}
        for token in self.special:  # what stands next to one depends on it, so such texts are not cut up
            whole.update((i, text) for i, text in enumerate(texts) if text and token in text)
        if len(self.words) > _REMEMBERED_WORDS:
            self.forget(_REMEMBERED_WORDS // 2)

        words, codes, starts = distinct_words([b"" if i in whole else text or b"" for i, text in enumerate(texts)])
        found = list(map(self.words.get, words))
        if new := list(dict.fromkeys(word for word, ids in zip(words, found) if ids is None)):
            self._learn(new)
            found = list(map(self.words.__getitem__, words))
            for word in new:
                if len(word) > _LONGEST_REMEMBERED:
                    del self.words[word]
        encoded = put_together(found, codes, starts)
        for i, text in whole.items():
            own = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
            encoded[i] = struct.pack(f"<{len(own)}I", *own)
        return encoded

    def forget(self, but: int = _REMEMBERED_WORDS // 6) -> None:
        """Keep some words only, those that came first: most frequent ones are among them.
        Tasks end with this, as idle workers keep their memory."""
        self.words = _Words(islice(self.words.items(), but), self.words.tokenize)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        others = []
        for word in words:
            parts = _PARTS(word)
            if len(parts) == 1 and parts[0] == word:
                self.words[word]
            elif "".join(parts) == word:
                self.words[word] = b"".join(map(self.words.__getitem__, parts))
            else:
                others.append(word)
        for part in (others[i:i + _TOGETHER] for i in range(0, len(others), _TOGETHER)):
            self.words.update(zip(part, self._ids(part)))

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word by the whole tokenizer.

        Words without white space are encoded as the lines of one text: a line feed
        between them is always a token of its own.
        """
        lines = "\n" + "\n".join(words)
        one_text = lines.split() == [word.removeprefix(" ") for word in words]
        found = self.tokenizer.encode_batch_fast([lines] if one_text else words, add_special_tokens=False)
        if not one_text:
            return [struct.pack(f"<{len(e)}I", *e.ids) for e in found]
        ids = np.array(found[0].ids, "<u4")
        starts, ids = (np.flatnonzero(ids == self.line_feed) * 4).tolist(), ids.tobytes()
        return [ids[a + 4:b] for a, b in zip(starts, [*starts[1:], len(ids)])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
