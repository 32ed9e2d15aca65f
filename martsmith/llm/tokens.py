"""Token ids of many texts at once, by a tokenizer that encodes each word by itself.

Texts are cut at ASCII white space, and signs behind letters are a word of their own.  Each distinct word of a batch is encoded once, and words are remembered between
batches, so the tokenizer only sees new ones.  This equals encoding whole texts for
tokenizers that drop white space before they merge, such as byte-pair encodings with
word ends.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"

# Words remembered at most (then the memory starts anew), and how long they may be.
REMEMBERED = 500_000
REMEMBERED_CHARS = 40

# Words of small letters that are encoded as one text.
_TOGETHER = 200

# Words whose encodings are held at once; the tokenizer's own results are large.
_AT_ONCE = 20_000

# Words of the first 256 characters but "<", with which names of special tokens begin.
_SIMPLE = r"^[\x00-;=-ÿ]*$"

# Small letters that no tokenizer changes or splits, alone and with ASCII signs behind them.
_LETTERS_ONLY = r"^[a-zß-öø-ÿ]+$"
_SIGNS_BEHIND = r"^(?P<stem>.*[a-zß-öø-ÿ])(?P<signs>[!-/:-@\[-`{-~]+)$"


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _encoded_plain(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """The ids of words of small letters, many per call: each is one word to the tokenizer too."""
    results = []
    joined = [" ".join(words[at : at + _TOGETHER]) for at in range(0, len(words), _TOGETHER)]
    for found in tokenizer.encode_batch(joined, add_special_tokens=False):
        ids, word = np.array(found.ids, np.uint32), np.array(found.word_ids)
        cuts = [0, *(np.flatnonzero(np.diff(word)) + 1).tolist(), len(ids)]
        raw = ids.tobytes()
        results += [raw[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
    return results


def _encoded_single(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """The ids of any words, each encoded by itself."""
    return [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class WordTokenizer:
    """Loads its file when first used, so that it can be sent to tasks."""

    _loaded: dict[str, tuple[Tokenizer, dict[str, bytes]]] = {}  # per process, by path
    _stowed: dict[str, tuple[pa.Array, pa.Array]] = {}  # words and their ids, by path

    def __init__(self, path: str) -> None:
        self.path = path

    def stow(self) -> None:
        """Keep the remembered words in a tenth of the memory until they are needed again.

        Worker processes live on between tasks, whose work may be another by then.
        """
        if self.path in self._loaded and self._loaded[self.path][1]:
            known = self._loaded[self.path][1]
            self._stowed[self.path] = pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.binary())
            known.clear()

    def _ids(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct ``words``, as 32-bit integers in bytes."""
        if self.path not in self._loaded:
            # Spark counts on one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded[self.path] = Tokenizer.from_file(self.path), {}
        tokenizer, known = self._loaded[self.path]
        if self.path in self._stowed:
            known.update(zip(*(column.to_numpy(zero_copy_only=False) for column in self._stowed.pop(self.path))))
        if len(known) > REMEMBERED:
            known.clear()
        names = words.to_pylist()
        ids = [known.get(w) for w in names]
        new = np.array([k for k, found in enumerate(ids) if found is None], np.int64)
        plain = pc.match_substring_regex(words.take(pa.array(new)), _LETTERS_ONLY).to_numpy(zero_copy_only=False).astype(bool)
        for same, encode in ((new[plain], _encoded_plain), (new[~plain], _encoded_single)):
            for at in range(0, len(same), _AT_ONCE):
                part = same[at : at + _AT_ONCE].tolist()
                for k, found in zip(part, encode(tokenizer, [names[k] for k in part])):
                    ids[k] = found
                    if len(names[k]) <= REMEMBERED_CHARS:
                        known[names[k]] = found
        return ids

    def _coded(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words' ids and how many each has, the texts' words as places among them, where words end, where texts begin."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        raw = words.flatten().dictionary_encode()
        distinct = raw.dictionary
        # The tokenizer lowers case after it has joined marks to letters, so only words without marks are lowered here.
        simple = pc.match_substring_regex(distinct, _SIMPLE)
        lower = pc.if_else(simple, pc.ascii_lower(distinct), distinct)
        parts = pc.extract_regex(pc.if_else(simple, lower, ""), _SIGNS_BEHIND)
        stem = pc.coalesce(pc.struct_field(parts, "stem"), lower)
        signs = pc.fill_null(pc.struct_field(parts, "signs"), "")
        # Each word is two units, its stem and the signs behind it; most have none.
        units = pa.concat_arrays([stem, signs]).dictionary_encode()
        ids = self._ids(units.dictionary)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pairs = units.indices.to_numpy().reshape(2, -1)
        codes = pairs[:, raw.indices.to_numpy()].T.ravel()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])]).astype(np.int64)
        offsets = words.offsets.to_numpy().astype(np.int64)
        return ids, sizes, codes, ends, ends[2 * (offsets - offsets[0])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (with the end last); null counts as empty."""
        ids, sizes, codes, ends, bounds = self._coded(texts)
        pool = np.frombuffer(b"".join(ids), np.uint32)
        starts = np.cumsum(sizes) - sizes
        # Each word's ids lie side by side in the pool.
        places = np.repeat(starts[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        return pool[places], bounds

    def count(self, texts: list[str]) -> np.ndarray:
        return np.diff(self._coded(pa.array(texts, pa.large_string()))[-1])
