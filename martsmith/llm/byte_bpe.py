"""Byte-level byte-pair encoding, merged by DuckDB inside each task, and decoding.

A split pattern cuts texts into pieces.  The bytes of pieces that are no token as a
whole become rows of (piece and position, token).  A recursive query joins neighbours
with the merge table and contracts each piece's leftmost pair of the lowest rank, until
no pair is left that the table knows.  Decoding looks up the tokens' bytes and
strings them together in order, on whole Arrow arrays.

Long pieces, such as a ruler of thousands of dashes, would take a turn per pair.  For
them, one turn also contracts the later places of the same pair.  Each would be next
anyway, unless the new token merges with a neighbour at a lower rank; such tokens are
marked in the merge table and contracted one place a turn.

Texts are only held by the batch, and a task remembers a bounded number of pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache, cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import read_table

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces remembered at most (then the memory starts anew), and how long they may be.
REMEMBERED = 250_000
REMEMBERED_BYTES = 64

# Bytes of pieces that one query merges, characters of texts encoded together, and tokens decoded together.
MERGED = 200_000
ENCODED = 2_000_000
DECODED = 300_000

# Bytes from which a piece counts as long.
LONG = 256

# A row's place is its piece in the upper 32 bits and its position in the lower ones; a merge's
# rank is in the upper 32 bits too, so that the least of (rank | position) is the leftmost pair.
_MERGE = """
WITH RECURSIVE parts(place, id, open) AS (
    SELECT place, id, true FROM start
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT x.place, x.id, x.before, m.rank | (x.place & 4294967295) AS rank
            FROM (
                SELECT place, id, lead(id) OVER byplace AS next, lead(place) OVER byplace AS after, lag(place) OVER byplace AS before
                FROM parts WHERE open WINDOW byplace AS (ORDER BY place)
            ) x LEFT JOIN merges m ON m.pair = (x.id::BIGINT << 32 | x.next) AND x.after >> 32 = x.place >> 32
        ), best AS (
            SELECT place >> 32 AS piece, min(rank) AS rank FROM pairs WHERE rank IS NOT NULL GROUP BY ALL
        )
        SELECT p.place, CASE WHEN p.rank = b.rank THEN (b.rank >> 32)::INT ELSE p.id END, b.rank IS NOT NULL
        FROM pairs p LEFT JOIN best b ON p.place >> 32 = b.piece
        WHERE b.rank IS NULL OR p.before IS NULL OR p.before <> (p.place >> 32 << 32 | (b.rank & 4294967295))
    )
)
SELECT place, id FROM parts WHERE NOT open ORDER BY place
"""

# The same for long pieces.  In a run of one pair's places, such as those in a row of equal tokens,
# every second one can be contracted, counted from the start of the run.
_MERGE_LONG = """
WITH RECURSIVE parts(place, id, open) AS (
    SELECT place, id, true FROM start
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT x.place, x.id, x.n, m.rank, m.alone
            FROM (
                SELECT place, id, lead(id) OVER byplace AS next, lead(place) OVER byplace AS after, row_number() OVER byplace AS n
                FROM parts WHERE open WINDOW byplace AS (ORDER BY place)
            ) x LEFT JOIN merges m ON m.pair = (x.id::BIGINT << 32 | x.next) AND x.after >> 32 = x.place >> 32
        ), best AS (
            SELECT place >> 32 AS piece, min(rank) AS rank, arg_min(n, rank | (place & 4294967295)) AS first
            FROM pairs WHERE rank IS NOT NULL GROUP BY ALL
        ), found AS (
            SELECT p.n, p.n - row_number() OVER (ORDER BY p.n) AS run
            FROM pairs p JOIN best b ON p.place >> 32 = b.piece AND p.rank = b.rank WHERE NOT p.alone OR p.n = b.first
        ), taken AS (
            SELECT n FROM (SELECT n, row_number() OVER (PARTITION BY run ORDER BY n) AS nth FROM found) WHERE nth % 2 = 1
        )
        SELECT p.place, CASE WHEN t.n IS NOT NULL THEN (b.rank >> 32)::INT ELSE p.id END, b.rank IS NOT NULL
        FROM pairs p LEFT JOIN best b ON p.place >> 32 = b.piece LEFT JOIN taken t ON t.n = p.n
        WHERE p.n - 1 NOT IN (SELECT n FROM taken)
    )
)
SELECT place, id FROM parts WHERE NOT open ORDER BY place
"""

def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


class _Tables:
    """A process's DuckDB connection with the tables of one rank file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # One thread, as Spark counts on; no folder to spill to, as queries are small.
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    @cached_property
    def merging(self) -> duckdb.DuckDBPyConnection:
        """The connection, with the merge table: every cut of a token into two other ones."""
        cuts = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        left, right, rank = np.array(cuts, np.int64).T
        alone = np.zeros(max(self.ranks.values()) + 1, bool)
        for part in (left, right):
            alone[part[rank < part]] = True
        made = pa.table({"pair": left << 32 | right, "rank": rank << 32, "alone": alone[rank]})
        self.db.register("made", made).execute("CREATE TABLE merges AS FROM made").unregister("made")
        return self.db

    @cached_property
    def vocabulary(self) -> pa.Array:
        """Each id's bytes; an empty entry at the end stands for ids beyond."""
        content = [b""] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            content[rank] = token
        return pa.array(content, pa.binary())

    def merged(self, pieces: list[bytes], query: str) -> list[bytes]:
        """Each piece's ids, as 32-bit integers in bytes."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece = np.repeat(np.arange(len(pieces)), sizes)
        position = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start = pa.table({"place": piece << 32 | position, "id": self.single[np.frombuffer(b"".join(pieces), np.uint8)]})
        db = self.merging.register("start", start)
        found = db.sql(query).fetchnumpy()
        db.unregister("start")
        ends = np.searchsorted(found["place"] >> 32, np.arange(len(pieces)), "right") * 4
        ids = np.asarray(found["id"], "<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


@cache
def _tables(path: str) -> _Tables:
    return _Tables(path)


class ByteBpe:
    """Reads its rank file when first used, so that it can be sent to tasks."""

    def __init__(self, path: str, pattern: str = PATTERN) -> None:
        self.path, self.pattern = path, pattern

    def _ids(self, pieces: list[str]) -> list[bytes]:
        tables = _tables(self.path)
        known = tables.known
        if len(known) > REMEMBERED:
            known.clear()
        found, short, long = {}, {}, {}
        for piece in pieces:
            if piece not in known:
                raw = piece.encode()
                if raw in tables.ranks:
                    found[piece] = tables.ranks[raw].to_bytes(4, "little")
                else:
                    (short if len(raw) < LONG else long)[piece] = raw
        for some, query in ((short, _MERGE), (long, _MERGE_LONG)):
            names, raw = list(some), list(some.values())
            ends = np.cumsum([len(r) for r in raw]) // MERGED
            for part in np.unique(ends):
                a, b = np.searchsorted(ends, [part, part + 1])
                found |= zip(names[a:b], tables.merged(raw[a:b], query))
        ids = [found[p] if p in found else known[p] for p in pieces]
        known |= {p: i for p, i in found.items() if len(p) <= REMEMBERED_BYTES}
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids; null counts as empty."""
        split = regex.compile(self.pattern).findall
        cut = [split(text or "") for text in texts]
        coded = pa.array([piece for pieces in cut for piece in pieces], pa.large_string()).dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        codes, results, at = coded.indices.to_numpy(), [], 0
        for pieces in cut:
            own = b"".join([ids[c] for c in codes[at : at + len(pieces)].tolist()])
            results.append(np.frombuffer(own, "<u4"))
            at += len(pieces)
        return results

    def decode(self, documents: list[np.ndarray]) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        vocabulary = _tables(self.path).vocabulary
        ends = np.cumsum([0, *(len(ids) for ids in documents)])
        ids = np.concatenate([np.zeros(0, np.uint32), *documents]).astype(np.uint32)
        tokens = vocabulary.take(pa.array(np.minimum(ids, len(vocabulary) - 1)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), b"").to_pylist()


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most``; a larger row is alone or ends its range."""
    part = (np.cumsum(sizes) - sizes) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def encode_texts(docs: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """(doc_id, ids) of every row of ``docs``; null and empty texts have no ids.  Other columns are ignored."""
    kind = dict(docs.dtypes)["doc_id"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b in _slices(sizes, ENCODED):
                part = batch.slice(a, b - a)
                ids = [i.view(np.int32) for i in bpe.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", text).mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, content) of every row with ``ids``.

    ``content`` holds the bytes, which need not be whole characters where ids were cut.  ids_sha256 is
    the digest of the ids as little-endian 32-bit integers.  Null ids count as none.
    """
    kind = dict(encoded.dtypes)["doc_id"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b in _slices(sizes, DECODED):
                part = batch.slice(a, b - a)
                flat, ends = part.column(1).flatten().to_numpy(), np.cumsum(sizes[a:b])
                ids = np.split(flat, ends[:-1])
                columns = [
                    part.column(0), pa.array(sizes[a:b]),
                    pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]), pa.array(bpe.decode(ids), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, f"doc_id {kind}, n_tokens long, ids_sha256 string, content binary"
    )


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and the digests of its ids and of its decoded bytes."""
    bpe = ByteBpe(ranks_path())
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), bpe), bpe)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("content", 256).alias("decoded_sha256"))
