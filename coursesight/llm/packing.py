"""Packing tokenised documents into fixed-length training sequences without padding.

Every document's ids, closed by an end id, are cut into full sequences and one
rest.  The rests are packed by minimum bin slack: for each window a bitset of
reachable sums finds the multiset of remaining lengths that comes closest to
its capacity, and the counts taken of each length are traced back.

Packing needs no shuffle: each task packs the rests of the documents it reads,
``REST_WINDOW`` at a time, so memory is bounded and a lost task repeats alone.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursesight.llm.batches import bound_batches, tidy
from coursesight.llm.tokens import encoder, tokenizer_path

REST_WINDOW = 8192  # rests packed together; more would fill windows no better
_ROWS = 2000        # pieces in one output batch
_TEXTS = 500        # encoded at once; more take more memory and are no faster

PIECE = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
         "sequence_id bigint, offset bigint")


def fullest(lengths: dict[int, int], capacity: int) -> Counter:
    """The multiset of the given lengths (length -> how many there are) whose sum
    comes closest to ``capacity`` without exceeding it, as length -> how many."""
    mask, reach, layers = (1 << capacity + 1) - 1, 1, []
    for length in sorted(lengths, reverse=True):
        left, lot = min(lengths[length], capacity // length), 1
        while left > 0:  # lots of 1, 2, 4, ... state every count up to the one there is
            take = min(lot, left)
            layers.append((reach, length, take))
            reach |= reach << length * take & mask
            left, lot = left - take, lot * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for before, length, take in reversed(layers):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


class _Rests:
    """Rests of documents by length, each as (document number, start, length)."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.counts: Counter = Counter()
        self.lengths: list[int] = []  # negated, a heap; may name lengths that have run out

    def add(self, length: int, document: int, start: int) -> None:
        if not self.counts[length]:
            heapq.heappush(self.lengths, -length)
        self.by_length[length].append((document, start))
        self.counts[length] += 1

    def take(self, length: int) -> tuple[int, int, int]:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        return *self.by_length[length].pop(), length

    def longest(self) -> int:
        while self.lengths and not self.counts[-self.lengths[0]]:
            del self.counts[-heapq.heappop(self.lengths)]
        return -self.lengths[0] if self.lengths else 0


def pack_rests(rests: list[tuple[int, int, int]], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) from rests shorter than ``capacity``.

    A window that no multiset fills exactly is filled by cutting one more rest.
    What is left for the last window is cut into power-of-two lengths, which
    need no padding either.
    """
    left = _Rests()
    for document, start, length in rests:
        left.add(length, document, start)
    while longest := left.longest():
        window, room = [left.take(longest)], capacity - longest
        for length, n in fullest(left.counts, room).items():
            window += [left.take(length) for _ in range(n)]
            room -= length * n
        if room and (longest := left.longest()):  # every rest left is longer than the room
            document, start, length = left.take(longest)
            window.append((document, start, room))
            left.add(length - room, document, start + room)
            room = 0
        if not room:
            yield window
            continue
        filled = capacity - room
        while filled:
            size = 1 << filled.bit_length() - 1
            filled -= size
            part = []
            while size:
                document, start, length = window.pop()
                if length > size:
                    window.append((document, start + size, length - size))
                    length = size
                part.append((document, start, length))
                size -= length
            yield part


def pack_documents(documents: DataFrame, sequence_tokens: int = 1024, end_id: int = 0,
                   tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece of a document: where its ids start in the document,
    the ids (little-endian unsigned 32-bit), and its place in a sequence.

    Each id of each document, the end id included, lies in exactly one piece;
    pieces follow each other in a sequence without gaps.  A sequence holds
    ``sequence_tokens`` ids or a power of two below that.

    A null or empty text is the end id alone.  Repeated rows are packed as often
    as they occur, a null ``doc_id`` stays null, an empty table gives no rows,
    and other columns are ignored.
    """
    if sequence_tokens < 1 or sequence_tokens & sequence_tokens - 1:
        raise ValueError("sequence_tokens must be a power of two")

    bound_batches(documents)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = encoder(tokenizer_path(tokenizer))
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple[int | None, bytes, int]] = []  # rests to pack: document, ids, the document's ids before them
        rests: list[tuple[int, int, int]] = []

        def piece(key, ids, before, start, length, offset):
            rows.append((key, before + start, length, ids[start * 4:(start + length) * 4], before + len(ids) // 4, sequence, offset))

        def packed() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              [c.split()[0] for c in PIECE.split(", ")])

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for window in pack_rests(rests, sequence_tokens):
                offset = 0
                for document, start, length in window:
                    piece(*waiting[document], start, length, offset)
                    offset += length
                sequence += 1
                if len(rows) >= _ROWS:
                    yield packed()
            waiting.clear()
            rests.clear()

        for part in (b.slice(i, _TEXTS) for b in batches for i in range(0, b.num_rows, _TEXTS)):
            for key, ids in zip(part.column(0).to_pylist(), tokens.encode(part.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                whole = total - total % sequence_tokens
                for start in range(0, whole, sequence_tokens):
                    piece(key, ids, 0, start, sequence_tokens, 0)
                    sequence += 1
                if total > whole:
                    rests.append((len(waiting), 0, total - whole))
                    waiting.append((key, ids[whole * 4:], whole))
                if len(rests) >= REST_WINDOW:
                    yield from flush()
                if len(rows) >= _ROWS:
                    yield packed()
        yield from flush()
        yield packed()
        tokens.forget()

    return documents.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(tidy(pack), PIECE)
