"""Find secrets: all rules run as one automaton over each text's bytes.

The combined automaton says where a match of some rule first ends.  From there the
rule's mirrored automaton finds where that match begins, and its forward automaton
how far it goes.  A rule's matches don't overlap; matches of different rules may.

Each text is read once, byte by byte, whatever the number of rules.  Texts are
scanned where they are read, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.automaton import compile_patterns
from martsmith.llm.text import read_table


@dataclass(frozen=True)
class SecretRule:
    """Matches shorter than ``least`` characters, taken at ``group``, are dropped after matching.

    A dropped match still uses up its text.  No match may begin inside another one of the
    same rule and end before it has first matched.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def long_enough(self, match: bytes) -> bool:
        if not self.group:
            return len(match) >= self.least
        found = re.fullmatch(self.pattern.encode(), match, re.I if self.any_case else 0)
        return len(found[self.group]) >= self.least


BASE_RULES = (
    SecretRule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6, group=2, any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", least=60),
    SecretRule("url_login", r"://[A-Za-z0-9._-]+:[A-Za-z0-9._!$*+-]+@", least=10),
)


class Scanner:
    """The rules' automata, ready to scan; built once per task."""

    def __init__(self, rules: tuple[SecretRule, ...]) -> None:
        self.rules = rules
        cased = [_either_case(r.pattern) if r.any_case else r.pattern for r in rules]
        self.search = compile_patterns(cased, search=True)
        self.forward = [compile_patterns([p]) for p in cased]
        self.backward = [compile_patterns([p], mirrored=True) for p in cased]

    @cached_property
    def _tables(self) -> tuple:
        return self.search.rows()[0], [a.rows()[0] for a in self.forward], [a.rows()[0] for a in self.backward]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_tables"}

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every match, in bytes, ordered."""
        row, forward, backward = self._tables
        used = [0] * len(self.rules)
        found = []
        for i, b in enumerate(data, 1):
            row = row[b]
            if row[256]:
                for k, rule in enumerate(self.rules):
                    if row[256] >> k & 1 and i > used[k]:
                        start = _furthest(backward[k], data, i - 1, used[k] - 1, -1)
                        if start is not None:
                            end = _furthest(forward[k], data, start, len(data), 1) + 1
                            used[k] = end
                            if rule.long_enough(data[start:end]):
                                found.append((start, k, end))
        return sorted(found)


def _either_case(pattern: str) -> str:
    """``pattern`` with each ASCII letter outside of classes and escapes as a class of both cases."""
    parts = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|.", pattern, re.S)
    return "".join(f"[{p.lower()}{p.upper()}]" if len(p) == 1 and p.isalpha() else p for p in parts)


def _furthest(row: list, data: bytes, at: int, stop: int, step: int) -> int | None:
    """The last position, going from ``at`` towards ``stop``, at which the automaton accepts."""
    last = None
    while at != stop:
        following = row[data[at]]
        if following[256]:
            last = at
        elif following is row and all(x is row for x in row[:256]):
            break  # nothing can match any more
        row = following
        at += step
    return last


def _characters(data: bytes, matches: list[tuple[int, int, int]]) -> dict[int, int]:
    """Code points before each byte offset that the matches name."""
    places, before, at = {}, 0, 0
    for offset in sorted({x for start, _, end in matches for x in (start, end)}):
        before += len(data[at:offset].decode())
        places[offset], at = before, offset
    return places


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...], text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and spans, an array of (kind, start, end).

    Offsets are in code points, ends exclusive; spans are ordered by start, then by the order of
    ``rules``.  Null and empty texts have none.  Other columns of ``docs`` are ignored.
    """
    scanner = Scanner(rules)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for value in batch.column(1):
                data = (value.as_py() or "").encode()
                matches = scanner.scan(data)
                place = _characters(data, matches)
                spans.append([{"kind": rules[k].kind, "start": place[s], "end": place[e]} for s, k, e in matches])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", text).mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of secrets per base kind, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"), BASE_RULES + MORE_RULES)
    kinds = [r.kind for r in BASE_RULES]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *wanted: F.filter("spans", lambda s: s["kind"].isin(*wanted))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
