"""Token ids of whole text columns, encoding each distinct word once.

Tokenizers that split a text into words before they merge characters give a word the
same ids wherever it stands.  So a column is cut where such a split is certain, the
distinct pieces are encoded with the library, and the ids are put back in text order
with array operations.  The result equals encoding every text on its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.textarrays import slices

SLICE_BYTES = 8 << 20
CACHED_PIECES = 1_000_000
PIECES_AT_ONCE = 1000
SPACE = "Ġ"  # how byte-level vocabularies write a space
LINE = "Ċ"  # and a line end
WORD_END = "</w>"
# Latin letters alone, or after one space: always a single word to the tokenizer.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Kinds of bytes. Control characters, apostrophes and what lies outside Latin-1 are OTHER: nothing is cut beside them.
OTHER, LETTER, DIGIT, MARK, BREAK, BLANK = range(6)
_KINDS = np.array([BLANK if c == " " else BREAK if c in "\t\n\x0b\x0c\r" else LETTER if c.isalpha() else DIGIT if c.isdigit()
                   else MARK if c.isprintable() and c != "'" else OTHER for c in map(chr, range(128))] + [OTHER] * 128, dtype=np.uint8)


class Ids(NamedTuple):
    """Ids of consecutive texts: those of text ``i`` are ``ids[first[i]:first[i + 1]]``."""
    rows: slice
    ids: np.ndarray
    first: np.ndarray


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a new piece starts at each byte; ``offsets`` are the bounds of the texts."""
    kind = _KINDS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] & 0x1F) != 0x17))  # all of Latin-1's upper half but two signs
    kind[accented] = kind[accented + 1] = LETTER
    before, after = kind[:-1], kind[1:]
    white, blank_before = after >= BREAK, before >= BREAK
    plain = (after >= LETTER) & (after <= MARK)
    starts = np.zeros(len(data), dtype=bool)
    starts[1:] = ((before >= LETTER) & (before <= MARK) & (white | (plain & (after != before)))) | (plain & (before == BREAK))
    # Of several white characters before a word of the same text, the last stands apart.
    apart = blank_before[:-1] & white[:-1] & plain[1:]
    apart[offsets[(offsets > 1) & (offsets < len(data))] - 2] = False
    starts[1:-1] |= apart
    starts[offsets[offsets < len(data)]] = True
    return starts


class ColumnEncoder:
    """A tokenizer applied to text columns, with the ids of the pieces seen so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition).get("added_tokens", [])]
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.marks_ends = any(token.endswith(WORD_END) for token in vocabulary)
        self.edges = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.edges[[i for t, i in vocabulary.items() if (t.endswith(WORD_END) if self.marks_ends else t.startswith((SPACE, LINE)))]] = True

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for k in range(0, len(texts), PIECES_AT_ONCE):
            for e in self.tokenizer.encode_batch_fast(texts[k:k + PIECES_AT_ONCE], add_special_tokens=False):
                yield np.array(e.ids, dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words as one text, and cut its ids where words begin or end.

        A word without a space before it gets a line end there, whose id is taken off again.
        """
        for k in range(0, len(words), PIECES_AT_ONCE):
            some = words[k:k + PIECES_AT_ONCE]
            bare = [w[0] != " " for w in some]
            text = "".join("\n" + w if b else w for w, b in zip(some, bare, strict=True))
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
            edges = 4 * np.flatnonzero(self.edges[ids])
            data = ids.tobytes()
            if self.marks_ends:
                yield from (data[a:b] for a, b in pairwise([0, *(edges + 4).tolist()]))
            else:
                yield from (data[a + 4 * b:c] for (a, c), b in zip(pairwise([*edges.tolist(), len(data)]), bare, strict=True))

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        words = [p for p in new if WORD.fullmatch(p)]
        others = [p for p in new if not WORD.fullmatch(p)]
        self.known.update(zip(words, self._encode_words(words), strict=True))
        self.known.update(zip(others, self._encode(others), strict=True))

    def encode(self, column: pa.Array) -> Iterator[Ids]:
        """Ids of every text of a column, a few megabytes of text at a time; a null text counts as empty."""
        for part in slices(column, SLICE_BYTES):
            texts = len(part.offsets) - 1
            if not len(part.data):
                yield Ids(part.rows, np.zeros(0, dtype="<u4"), np.zeros(texts + 1, dtype=np.int64))
                continue
            starts = _cuts(part.data, part.offsets)
            for i in self._special_texts(column[part.rows]):
                starts[part.offsets[i] + 1:part.offsets[i + 1]] = False
            at = np.flatnonzero(starts)
            pieces = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.append(at, len(part.data))), pa.py_buffer(part.data)])
            pieces = pieces.dictionary_encode()
            names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._learn(names)
            found = [self.known[name] for name in names]
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
            flat, begin = np.frombuffer(b"".join(found), dtype="<u4"), np.cumsum(sizes) - sizes
            which = pieces.indices.to_numpy()
            ends = np.cumsum(sizes[which])
            before = ends - sizes[which]
            ids = flat[np.arange(ends[-1]) + np.repeat(begin[which] - before, sizes[which])]
            yield Ids(part.rows, ids, np.append(before, ends[-1])[np.searchsorted(at, part.offsets)])

    def _special_texts(self, column: pa.Array) -> list[int]:
        """Texts that hold a special token's own characters; the library reads those before it splits words."""
        found = set()
        for token in self.special:
            found.update(np.flatnonzero(pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)).tolist())
        return sorted(found)


@lru_cache(maxsize=2)
def column_encoder(definition: str) -> ColumnEncoder:
    """The encoder of a tokenizer definition (JSON), kept for the next tasks of the same worker."""
    return ColumnEncoder(definition)
