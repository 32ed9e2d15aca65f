"""Pack documents into training sequences of a fixed length, with almost no padding.

Each task packs the documents it reads.  What a document has beyond whole sequences
is a remainder, and remainders wait in a window.  Minimum bin slack fills the next
sequence: with the longest remainder in it, subset sums over the window's lengths,
kept as bits of one integer, show which totals can be reached; the one closest to
capacity is chosen and traced back to how many remainders of each length it takes.
Should that leave room, the next remainder is cut to fill it.

A task's last tokens don't fill a sequence.  They are cut into sequences whose
lengths are powers of two, which need no padding.

There is no shuffle, and a task holds one batch and one window of remainders.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from martsmith.llm.text import lean, read_table
from martsmith.llm.tokens import WordTokenizer, tokenizer_path

CAPACITY = 4096
END = 2
WINDOW = 1_000

# Texts that are encoded together.
_SLICE = 3_000

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fullest(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """Of ``lengths`` (length: how many there are), a choice whose total is closest to ``capacity`` from below."""
    reached, steps = 1, []
    every = (1 << capacity + 1) - 1
    for length, count in lengths.items():
        times = 1
        while count and length * times <= capacity:
            take = min(times, count)
            steps.append((length, take, reached))
            reached |= reached << length * take & every
            count -= take
            times *= 2
        if reached >> capacity & 1:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class _Packer:
    """Turns documents into pieces (doc_id, start, length, checksum, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int, window: int, first_sequence: int) -> None:
        self.capacity, self.window, self.sequence = capacity, window, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)  # remainders by length
        self.n_waiting = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:].copy(), len(ids)))
        while self.n_waiting > self.window:
            self._fill()

    def finish(self) -> None:
        while sum(length * len(same) for length, same in self.waiting.items()) >= self.capacity:
            self._fill()
        rest = [part for same in self.waiting.values() for part in same]
        self.waiting.clear()
        left = sum(len(part[2]) for part in rest)
        while left:
            size = 1 << left.bit_length() - 1
            rest = self._place(rest, size)
            left -= size

    def _wait(self, part: tuple) -> None:
        self.waiting[len(part[2])].append(part)
        self.n_waiting += 1

    def _take(self, length: int) -> tuple:
        same = self.waiting[length]
        part = same.pop()
        if not same:
            del self.waiting[length]
        self.n_waiting -= 1
        return part

    def _fill(self) -> None:
        longest = max(self.waiting)
        parts = [self._take(longest)]
        counts = {length: len(same) for length, same in sorted(self.waiting.items(), reverse=True)}
        for length, n in fullest(counts, self.capacity - longest).items():
            parts += [self._take(length) for _ in range(n)]
        if sum(len(p[2]) for p in parts) < self.capacity and self.waiting:
            parts.append(self._take(max(self.waiting)))
        for part in self._place(parts, self.capacity):
            self._wait(part)

    def _place(self, parts: list[tuple], size: int | None = None) -> list[tuple]:
        """Put ``parts`` into the next sequence, up to ``size`` tokens; what doesn't fit is returned."""
        offset, rest = 0, []
        for doc_id, start, ids, total in parts:
            room = len(ids) if size is None else min(len(ids), size - offset)
            if room:
                self.pieces.append((doc_id, start, room, zlib.crc32(ids[:room].astype("<u4").tobytes()), total, self.sequence, offset))
                offset += room
            if room < len(ids):
                rest.append((doc_id, start + room, ids[room:], total))
        self.sequence += 1
        return rest


def pack(
    docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", capacity: int = CAPACITY, end: int = END, window: int = WINDOW
) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Each document is its ids and then ``end``, so null and empty texts are one token.  Every id is
    in one piece.  Sequences have ``capacity`` tokens, or fewer by a power of two.  Rows that
    repeat a doc_id are packed each; other columns of ``docs`` are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", *(c.split()[0] for c in PIECES.split(", "))]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, id_type = _Packer(capacity, window, TaskContext.get().partitionId() << 40), None

        def made() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces)) or [()] * len(names)
            packer.pieces = []
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                ids, bounds = tokenizer.encode(part.column(1))
                for k, doc_id in enumerate(part.column(0).to_pylist()):
                    packer.add(doc_id, np.append(ids[bounds[k] : bounds[k + 1]], np.uint32(end)))
            yield made()
        tokenizer.stow()
        if id_type is not None:
            packer.finish()
            yield made()

    return docs.select("doc_id", text).mapInArrow(lean(packed), f"doc_id {kind}, {PIECES}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack(read_table(spark, folder, "documents"), WordTokenizer(tokenizer_path()))
