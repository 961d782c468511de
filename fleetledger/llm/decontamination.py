"""Find benchmark passages in documents with a prefix-filtered join of shingles.

An item's windows are its runs of 13 words (a shorter item is one window).  A
document contains a window only if it contains every shingle of it, so one
shingle per window is enough to look for: the one that is rarest over all
documents.  Where a document has such a shingle, the window's place in the text
follows from the shingle's place in the window; if that lies within the document,
all words are compared.

Benchmarks are handled in blocks of bounded size, so that an index always fits in
memory; every document meets every block.  Words are runs of ASCII letters and
digits and any other non-ASCII characters, without ASCII case, and are compared
by 64-bit hashes.  Null and empty texts have no words; items without words have
no windows; equal items are all reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.textarrays import ALPHANUMERIC, mix, per_text, slices, sums, words

WINDOW = 13
SHINGLE = 3
BLOCK_CHARS = 4_000_000
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Index(NamedTuple):
    """Windows of a block of items, sorted by the shingle to look for."""
    keys: np.ndarray      # shingle
    offsets: np.ndarray   # words of the window before it
    starts: np.ndarray    # first word of the window in ``hashes``
    sizes: np.ndarray     # words in the window
    items: np.ndarray     # number of the item in ``names``
    hashes: np.ndarray    # words of all items
    names: list[str]
    lengths: tuple[int, ...]  # of the shingles, in words


def _item_blocks(items: DataFrame, item: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Items in blocks of at most ``BLOCK_CHARS`` characters (or one item), one block in memory at a time."""
    names, texts, size = [], [], 0
    for row in items.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        if texts and size + len(row[1]) > BLOCK_CHARS:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    if texts:
        yield names, texts


def _spots(hashes: np.ndarray, first: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles of each of the ``lengths`` in words, and the word that each begins at."""
    ends = np.repeat(first[1:], np.diff(first))
    for size in lengths:
        count = max(0, len(hashes) - size + 1)
        inside = np.flatnonzero(np.arange(count) + size <= ends[:count])
        grams = hashes[:count].copy()
        for k in range(1, size):
            grams = grams * _STEP + hashes[k:count + k]
        yield mix(grams[inside] + np.uint64(size)), inside


class Windows(NamedTuple):
    """Windows of a block of items, and the shingles of each, one to a column."""
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    keys: np.ndarray
    valid: np.ndarray
    hashes: np.ndarray


def _windows(texts: list[str]) -> Windows:
    part = next(slices(pa.array(texts, pa.large_string()), 1 << 40))
    hashes, first, _, _ = words(part, ALPHANUMERIC)
    counts = np.diff(first)
    starts = np.arange(len(hashes))
    of = per_text(first)
    sizes = np.minimum(counts[of], WINDOW)
    fits = starts + sizes <= first[1:][of]
    starts, sizes, of = starts[fits], sizes[fits], of[fits]
    length = np.minimum(sizes, SHINGLE)
    columns = np.arange(WINDOW - SHINGLE + 1)
    valid = columns <= (sizes - length)[:, None]
    keys = np.zeros(valid.shape, dtype=np.uint64)
    for size, (grams, at) in enumerate(_spots(hashes, first, range(1, SHINGLE + 1)), 1):
        placed = np.zeros(len(hashes) + WINDOW, dtype=np.uint64)
        placed[at] = grams
        here = valid & (length == size)[:, None]
        keys[here] = placed[(starts[:, None] + columns)[here]]
    return Windows(starts, sizes, of, keys, valid, hashes)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``keys`` that occur in the sorted ``wanted``; a small table of hash bits passes over most others."""
    seen = np.zeros(1 << 20, dtype=bool)
    seen[(wanted >> np.uint64(44)).astype(np.int64)] = True
    near = np.flatnonzero(seen[(keys >> np.uint64(44)).astype(np.int64)])
    place = np.searchsorted(wanted, keys[near])
    return near[wanted[np.minimum(place, len(wanted) - 1)] == keys[near]]


def shingle_counts(docs: DataFrame, text: str, wanted: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """Occurrences over all documents of each shingle in the sorted ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches):
        total = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = words(part, ALPHANUMERIC)
                for grams, _ in _spots(found.hashes, found.first, lengths):
                    hits = grams[_lookup(grams, shared.value)]
                    total += np.bincount(np.searchsorted(shared.value, hits), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], names=["k", "n"])

    rows = docs.select(text).mapInArrow(count, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(wanted), dtype=np.int64)
    counts[rows["k"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def build_indexes(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> Iterator[Index]:
    """An index for each block of items, looking for each window's rarest shingle."""
    for names, texts in _item_blocks(items, item, item_text):
        found = _windows(texts)
        if not len(found.starts):
            continue
        lengths = tuple(np.unique(np.minimum(found.sizes, SHINGLE)).tolist())
        wanted = np.unique(found.keys[found.valid])
        counts = shingle_counts(docs, text, wanted, lengths)
        rarity = np.where(found.valid, counts[np.minimum(np.searchsorted(wanted, found.keys), len(wanted) - 1)], np.iinfo(np.int64).max)
        offsets = rarity.argmin(axis=1)
        keys = found.keys[np.arange(len(offsets)), offsets]
        order = np.argsort(keys, kind="stable")
        yield Index(keys[order], offsets[order], found.starts[order], found.sizes[order], found.items[order], found.hashes, names, lengths)


def _matches(index: Index, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur: the word of the documents that each begins at, and its number in the index."""
    begin, limit = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    places, windows = [], []
    for grams, at in _spots(hashes, first, index.lengths):
        hits = _lookup(grams, index.keys)
        low, high = (np.searchsorted(index.keys, grams[hits], side=s) for s in ("left", "right"))
        each = np.repeat(np.arange(len(hits)), high - low)
        window = low[each] + np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        spot = at[hits][each]
        start = spot - index.offsets[window]
        fits = (start >= begin[spot]) & (start + index.sizes[window] <= limit[spot]) if len(spot) else np.zeros(0, bool)
        start, window = start[fits], window[fits]
        for k in range(WINDOW):
            same = (k >= index.sizes[window]) | (hashes[np.minimum(start + k, len(hashes) - 1)] == index.hashes[np.minimum(index.starts[window] + k, len(index.hashes) - 1)])
            start, window = start[same], window[same]
        places.append(start)
        windows.append(window)
    return np.concatenate(places), np.concatenate(windows)


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie inside a benchmark window.

    Returns for every row its key, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window) and ``items`` (sorted ids, as text, of the items
    with occurring windows; a null stands for all items without an id).
    """
    context = docs.sparkSession.sparkContext
    indexes = [context.broadcast(x) for x in build_indexes(docs, items, text, item, item_text)]

    def search(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, ALPHANUMERIC)
                hit = np.zeros(len(found.hashes) + 1, dtype=np.int64)
                named = [set() for _ in range(len(found.first) - 1)]
                of = per_text(found.first)
                for index in (x.value for x in indexes):
                    starts, windows = _matches(index, found.hashes, found.first)
                    np.add.at(hit, starts, 1)
                    np.add.at(hit, starts + index.sizes[windows], -1)
                    for doc, number in set(zip(of[starts].tolist(), index.items[windows].tolist())):
                        named[doc].add(index.names[number])
                inside = np.cumsum(hit)[:-1] > 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[part.rows], pa.array(np.diff(found.first), pa.int64()),
                    pa.array(sums(inside, found.first).astype(np.int64)), pa.array([sorted(x, key=lambda name: (name is not None, name)) for x in named], pa.list_(pa.string()))],
                    names=[key, "n_words", "n_hit", "items"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(search, f"`{key}` {kind}, n_words long, n_hit long, items array<string>")


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """A document is contaminated when benchmark passages make up a twentieth of its words or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
