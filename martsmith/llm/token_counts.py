"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments of some hundred words, each starting at white
space, so that no token crosses a cut.  A segment tree holds the characters and
tokens of the segments and their sums.  An edit walks down the characters' sums to
the segments it touches (and the one before, if the edit takes away the white space
at its cut).  Once a batch of documents has its edits, those segments are encoded
again and the sums above them updated.

Trees are stored as two arrays: element 1 is the whole document, elements 2i and
2i+1 are the halves of element i, and the last half of the array are the segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from martsmith.llm.tokens import WordTokenizer

# Characters after which a segment ends at the next white space.
SEGMENT = 1_000

_SPACES = " \t\n\x0b\x0c\r"
_SLICE = 200


def segments(text: str) -> list[str]:
    """``text`` in parts that begin at white space and have SEGMENT characters or a little more."""
    parts, at = [], 0
    while len(text) - at > SEGMENT:
        cut = at + SEGMENT
        while cut < len(text) and text[cut] not in _SPACES:
            cut += 1
        parts.append(text[at:cut])
        at = cut
    return [*parts, text[at:]] if at < len(text) or not parts else parts


def tree(leaves: list[int]) -> list[int]:
    width = 1 << max(0, len(leaves) - 1).bit_length()
    nodes = [0] * width + list(leaves) + [0] * (width - len(leaves))
    for i in range(width - 1, 0, -1):
        nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
    return nodes


def _leaf(chars: list[int], offset: int) -> tuple[int, int]:
    """The element of the segment that holds character ``offset``, and where the segment starts."""
    i, start = 1, 0
    while 2 * i < len(chars):
        i *= 2
        if offset - start >= chars[i]:
            start += chars[i]
            i += 1
    return i, start


def _set(nodes: list[int], i: int, value: int) -> None:
    change = value - nodes[i]
    while i:
        nodes[i] += change
        i //= 2


def _start(chars: list[int], i: int) -> int:
    """Where segment ``i`` starts in the text."""
    start = 0
    while i > 1:
        start += chars[i - 1] if i % 2 else 0
        i //= 2
    return start


class CountedText:
    """A text with its trees; ``encoded`` is how many characters edits had to encode.

    Edits only mark the segments they change.  These are encoded by :func:`recount`, for many
    texts at once, or when ``tokens`` is read.
    """

    def __init__(self, text: str, chars: list[int], tokens: list[int], tokenizer: WordTokenizer) -> None:
        self.text, self.chars, self.counted, self.tokenizer = text, chars, tokens, tokenizer
        self.changed: set[int] = set()
        self.encoded = 0

    @property
    def tokens(self) -> list[int]:
        recount([self], self.tokenizer)
        return self.counted

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to before ``end``."""
        last = max(0, len(self.text) - 1)
        first, begin = _leaf(self.chars, min(start, last))
        if start == begin > 0:
            first, begin = _leaf(self.chars, begin - 1)
        final, stop = _leaf(self.chars, min(max(start, end - 1), last))
        stop += self.chars[final]
        size = start - begin + len(new) + stop - end
        self.text = self.text[:start] + new + self.text[end:]
        if size > 4 * SEGMENT:
            self._cut_again(first, final, segments(self.text[begin : begin + size]))
            return
        for i in range(first, final + 1):
            _set(self.chars, i, size if i == first else 0)
            self.changed.add(i)

    def _cut_again(self, first: int, final: int, parts: list[str]) -> None:
        """New segments in place of some: new trees, but only the new segments are to be encoded."""
        width = len(self.chars) // 2
        self.chars = tree(self.chars[width:first] + list(map(len, parts)) + self.chars[final + 1 :])
        self.counted = tree(self.counted[width:first] + [0] * len(parts) + self.counted[final + 1 :])
        wider = len(self.chars) // 2 - width
        behind = wider + len(parts) - (final + 1 - first)
        moved = {i + (wider if i < first else behind) for i in self.changed if not first <= i <= final}
        self.changed = moved.union(range(first + wider, first + wider + len(parts)))


def recount(texts: list[CountedText], tokenizer: WordTokenizer) -> None:
    """Encode the changed segments of all ``texts`` together and bring their sums up to date."""
    changed = [(row, i, _start(row.chars, i)) for row in texts for i in row.changed]
    if not changed:
        return
    parts = [row.text[start : start + row.chars[i]] for row, i, start in changed]
    for (row, i, _), part, n in zip(changed, parts, tokenizer.count(parts).tolist()):
        _set(row.counted, i, n)
        row.encoded += len(part)
    for row in texts:
        row.changed.clear()


def count_tokens(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """(doc_id, text, n_tokens, chars_tree, tokens_tree) for each row of ``docs``; null counts as empty."""
    kind = dict(docs.dtypes)["doc_id"]
    numbers = pa.list_(pa.int64())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                part = batch.slice(at, _SLICE)
                parts = [segments(t or "") for t in part.column(1).to_pylist()]
                counts = iter(tokenizer.count([s for p in parts for s in p]).tolist())
                tokens = [tree([next(counts) for _ in p]) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t[1] for t in tokens], pa.int64()), part.column(1),
                     pa.array([tree(list(map(len, p))) for p in parts], numbers), pa.array(tokens, numbers)],
                    ["doc_id", "n_tokens", "text", "chars_tree", "tokens_tree"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_tokens long, text string, chars_tree array<long>, tokens_tree array<long>"
    )


def apply_edits(counted: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """The rows of :func:`count_tokens` after their ``edits``, with n_tokens_before and encoded_chars.

    ``edits`` is an array of (start, end, text): text in place of the characters from start to before
    end, all counted in the text before any edit.  Offsets past the end mean the end.  Edits of one
    document must not overlap; of two at one place, the first in the array comes first.  Null is none.
    """
    kind = dict(counted.dtypes)["doc_id"]
    numbers = pa.list_(pa.int64())

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SLICE):
                rows, before = [], []
                part = batch.slice(at, _SLICE)
                for text, chars, tokens, edits in zip(*(part.column(i).to_pylist() for i in range(1, 5))):
                    row = CountedText(text or "", chars, tokens, tokenizer)
                    before.append(tokens[1])
                    size = len(row.text)
                    # From the last to the first, so that earlier offsets stay true.
                    placed = sorted(enumerate(edits or []), key=lambda e: (e[1]["start"], e[1]["end"], e[0]))
                    for _, edit in reversed(placed):
                        start = min(edit["start"], size)
                        row.replace(start, max(start, min(edit["end"], size)), edit["text"] or "")
                    rows.append(row)
                recount(rows, tokenizer)
                columns = [pa.array([r.tokens[1] for r in rows], pa.int64()), pa.array(before, pa.int64()),
                           pa.array([r.encoded for r in rows], pa.int64()), pa.array([r.text for r in rows], pa.string()),
                           pa.array([r.chars for r in rows], numbers), pa.array([r.tokens for r in rows], numbers)]
                names = ["n_tokens", "n_tokens_before", "encoded_chars", "text", "chars_tree", "tokens_tree"]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *names])

    return counted.select("doc_id", "text", "chars_tree", "tokens_tree", "edits").mapInArrow(
        edited,
        f"doc_id {kind}, n_tokens long, n_tokens_before long, encoded_chars long, text string, "
        "chars_tree array<long>, tokens_tree array<long>",
    )
