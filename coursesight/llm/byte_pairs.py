"""Byte-level BPE as queries: texts to token ids and back, from a table of ranks.

A split pattern cuts a text into pieces.  Each piece starts as one token for each
byte, and a recursive query contracts it: the token positions join the table of
merges, every piece replaces its leftmost pair of the smallest rank, and pieces
without a pair left drop out.  Decoding joins the ids with the vocabulary and
puts the bytes together in the order of their positions.

The queries run in DuckDB inside the tasks, for the distinct pieces of a few
megabytes of text at a time.  Running text repeats its words, so each worker
remembers the words it has seen; a lost task repeats alone.  The work for one
piece grows with the square of its length, which is that of the longest run of
letters, digits or signs in a text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType

from coursesight.llm.batches import tidy
from coursesight.llm.words import distinct_words, put_together

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SIGNS = frozenset(".,;:!?)")
_REMEMBERED = 800_000         # words, about 250 MB with what they decode to
_LONGEST_REMEMBERED = 48      # characters of a word, or bytes of its ids
_TOGETHER = 4_000_000         # characters encoded, or ids decoded, at once

# State: a piece's tokens, and whether it may have pairs left.  ``best`` is the smallest
# rank of a pair with its leftmost position in the lower 31 bits.
_CONTRACT = """
    with recursive state(piece, ids, open) as (
        select piece, ids, true from pieces
        union all
        select piece, if(best is null, ids, ids[:(best & 2147483647) - 1] || [(best >> 31)::int] || ids[(best & 2147483647) + 2:]),
               best is not null
        from (select * from state where open)
        left join (
            select piece, min(merged::bigint << 31 | position) as best
            from (select piece, unnest(ids[:-2])::bigint << 32 | unnest(ids[2:]) as pair, unnest(range(1, len(ids))) as position
                  from state where open)
            join merges using (pair) group by piece) using (piece)
    )
    select ids from state where not open order by piece"""

_DECODE = """
    select string_agg(part, '' order by position) as latin
    from (select run, unnest(ids) as id, unnest(range(len(ids))) as position from runs) join vocabulary using (id)
    group by run order by run"""


def rank_path(path: str | None) -> str:
    """The given file of ranks, or the default one in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _lists(parts: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit integers, one list for each part."""
    ends = np.fromiter(accumulate(map(len, parts), initial=0), "<i4", len(parts) + 1) // 4
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


class BytePairs:
    """A table of ranks in DuckDB, and what it has encoded and decoded so far."""

    def __init__(self, path: str):
        import duckdb
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces_of = regex.compile(SPLIT_PATTERN).findall
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], "<i4")
        self.starts_word = np.zeros(max(self.ranks.values()) + 1, bool)
        self.starts_word[[rank for token, rank in self.ranks.items() if token.startswith(b" ")]] = True
        merges = [(left << 32 | right, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                  if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None]
        self.duck = duckdb.connect(config={"threads": 1})
        self._load("merges", pa.table(list(map(pa.array, zip(*merges))), ["pair", "merged"]))
        # Bytes as the characters of the same number, as only texts can be put together.
        self._load("vocabulary", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "part": [t.decode("latin-1") for t in self.ranks]}))
        self.words: dict[str, bytes] = {}  # word, with the space before it if there is one -> its ids
        self.decoded = {b"": b""}          # run of ids -> its bytes

    def _load(self, name: str, rows: pa.Table) -> None:
        self.duck.register("loaded", rows)
        self.duck.execute(f"create table {name} as select * from loaded")
        self.duck.unregister("loaded")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.ChunkedArray:
        self.duck.register(name, rows)
        found = self.duck.sql(sql).to_arrow_table().column(0)
        self.duck.unregister(name)
        return found

    def contract(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; one that is a token itself is not cut up."""
        ids = {piece: self.ranks[piece].to_bytes(4, "little") for piece in pieces if piece in self.ranks}
        if new := [piece for piece in pieces if piece and piece not in ids]:
            tokens = [self.of_byte[np.frombuffer(piece, np.uint8)].tobytes() for piece in new]
            found = self._query(_CONTRACT, "pieces", pa.table({"piece": np.arange(len(new)), "ids": _lists(tokens)})).combine_chunks()
            data, ends = found.values.to_numpy().astype("<i4", copy=False).tobytes(), (found.offsets.to_numpy() * 4).tolist()
            ids.update((piece, data[a:b]) for piece, a, b in zip(new, ends, ends[1:]))
        return [ids.get(piece, b"") for piece in pieces]

    def encode_words(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of the words of texts, as little-endian 32-bit integers, and where they stand: see ``distinct_words``.

        The pattern starts a new piece at every space before a character that is no white space.
        """
        words, codes, starts = distinct_words([text.encode() for text in texts])
        found = list(map(self.words.get, words))
        if new := {word: self._pieces(word) for word, ids in zip(words, found) if ids is None}:
            pieces = list(set(chain.from_iterable(new.values())) - self.words.keys())
            self.words.update(zip(pieces, self.contract([piece.encode() for piece in pieces])))
            self.words.update([(word, b"".join(map(self.words.__getitem__, parts))) for word, parts in new.items() if len(parts) != 1])
            found = list(map(self.words.__getitem__, words))
            self.words = _bounded(self.words, {*new, *pieces})
        return found, codes, starts

    def encode(self, texts: list[str]) -> list[list[bytes]]:
        """Ids of whole texts, word by word."""
        words, codes, starts = self.encode_words(texts)
        return [[words[code] for code in codes[a:b]] for a, b in zip(starts, starts[1:])]

    def _pieces(self, word: str) -> list[str]:
        """The pattern's pieces of a word; most words need no search for them."""
        if word[1:].isalpha() and word[0] == " ":
            return [word]
        if word[-1:] in _SIGNS and word[1:-1].isalpha() and word[0] == " ":
            return [word[:-1], word[-1]]
        return self.pieces_of(word)

    def runs(self, ids: np.ndarray) -> list[bytes]:
        """Ids cut where a word starts with its space, so that runs repeat."""
        data = ids.astype("<i4", copy=False).tobytes()
        ends = [0, *(np.flatnonzero(self.starts_word[ids[1:]]) * 4 + 4).tolist(), len(data)]
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def decode_runs(self, runs: list[bytes]) -> list[bytes]:
        """Bytes that each run of ids stands for."""
        found = list(map(self.decoded.get, runs))
        if new := list({run for run, part in zip(runs, found) if part is None}):
            latin = self._query(_DECODE, "runs", pa.table({"run": np.arange(len(new)), "ids": _lists(new)}))
            self.decoded.update(zip(new, (text.encode("latin-1") for text in latin.to_numpy(zero_copy_only=False))))
            found = list(map(self.decoded.__getitem__, runs))
            self.decoded = _bounded(self.decoded, new)
        return found

    def decode(self, texts: list[list[bytes]]) -> list[bytes]:
        """Bytes that runs of ids stand for, put together for each text."""
        coded = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
        starts = np.fromiter(accumulate(map(len, texts), initial=0), np.int64, len(texts) + 1)
        return put_together(self.decode_runs(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy(), starts)


def _bounded(known: dict, new: Iterable) -> dict:
    """Without long words, and without the latest ones if there are too many: frequent words come early."""
    for word in new:
        if len(word) > _LONGEST_REMEMBERED:
            del known[word]
    return known if len(known) <= _REMEMBERED else dict(islice(known.items(), _REMEMBERED * 2 // 3))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One for each file of ranks and worker process."""
    return BytePairs(path)


def _lots(column: pa.Array, value: Callable) -> Iterator[list]:
    """All values of a column, a bounded amount at a time."""
    lot, size = [], 0
    for item in column:
        lot.append(value(item))
        size += len(lot[-1])
        if size > _TOGETHER:
            yield lot
            lot, size = [], 0
    yield lot


def encode_texts(texts: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """The rows with ``ids`` (array<int>), the token ids of the whole text, in place of the text.

    With ``decoded``, a column of that name (binary) has what these ids decode to, as
    ``decode_ids`` gives it; that spares a second pass to verify an encoding.

    A null or empty text has no ids.  Strings that look like special tokens are
    ordinary text.  Rows are independent: repeated ones and nulls elsewhere pass
    through, an empty table stays empty, and columns with the names of new ones are
    replaced.  Long texts are encoded whole.
    """
    def encode(pairs: BytePairs, column: pa.Array) -> list[pa.Array]:
        found, back = [], []
        for lot in _lots(column, lambda x: x.as_py() or ""):
            words, *places = pairs.encode_words(lot)
            found += put_together(words, *places)
            back += put_together(pairs.decode_runs(words), *places) if decoded else ()
        return [_lists(found), *([pa.array(back, pa.binary())] if decoded else [])]

    new = {ids: ArrayType(IntegerType())} | ({decoded: BinaryType()} if decoded else {})
    return _mapped(texts, text, F.col(text).cast("string"), new, encode, ranks)


def decode_ids(encoded: DataFrame, ranks: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The rows with ``decoded`` (binary), the bytes that the ids stand for, in place of the ids.

    Null or empty ids give no bytes.  Ids need not form valid UTF-8 together, but
    each must be in the vocabulary.
    """
    def decode(pairs: BytePairs, column: pa.Array) -> list[pa.Array]:
        found = []
        for lot in _lots(column, lambda x: x.values.to_numpy() if x.is_valid else np.empty(0, np.int32)):
            found += pairs.decode(list(map(pairs.runs, lot)))
        return [pa.array(found, pa.binary())]

    return _mapped(encoded, ids, F.col(ids), {decoded: BinaryType()}, decode, ranks)


def _mapped(rows: DataFrame, drop: str, value: Column, new: dict[str, DataType],
            work: Callable, ranks: str | None) -> DataFrame:
    """The rows with the columns that ``work`` makes of ``value``, in place of the column ``drop``."""
    kept = [F.col(f"`{c}`") for c in rows.columns if c != drop and c not in new]
    given = rows.select(*kept, value.alias(drop))
    schema = given.select(*kept).schema
    for name, kind in new.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_path(ranks))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *work(pairs, batch.columns[-1])], schema.names)

    return given.mapInArrow(tidy(run), schema)
