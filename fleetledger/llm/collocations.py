"""Phrases whose words stand together more often than their own frequencies explain.

Counting uses a prefix-free parse.  Every text is cut into chunks where a window of words
hashes to a trigger value, so equal passages give equal chunks wherever they stand.  A chunk
keeps the window that closes it, and the next chunk opens with the same words.  The distinct
chunks and how often each occurs are the dictionary; phrases are counted once per distinct
chunk, times its occurrences.  A phrase belongs to the chunk in which it starts before the
closing window, so what chunks share is counted once.

Phrases are counted by length.  A phrase can only be frequent if the two phrases within it
that are one word shorter are, so a bitmap of fixed size, with all frequent phrases so far,
keeps most others out of the shuffle.  It may let too many through, never too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept
from fleetledger.llm.textarrays import Words, byte_class, mix, per_text, shingles, slices, words

MOST_WORDS = 5
OVERLAP = MOST_WORDS - 1  # words in the window that closes a chunk
CHUNK_WORDS = 32          # mean distance of trigger windows
BITMAP_BITS = 1 << 27
BREAKS = b".,;:!?\n\x0b\x0c\r"
INSIDE = byte_class(BREAKS + b" \t")
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Copies of the given byte ranges, which may overlap."""
    sizes = end - start
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    taken = data[np.arange(offsets[-1], dtype=np.int64) + np.repeat(start - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each text, and the number of words that each has before its closing window."""
    for batch in batches:
        for part in slices(batch.column(1)):
            found = words(part, INSIDE)
            count = np.diff(found.first)
            if not count.any():
                continue
            text = per_text(found.first)
            opens = np.zeros(len(text), dtype=bool)
            long = count >= OVERLAP
            windows, _ = shingles(found.hashes, found.first, OVERLAP)
            whole = np.arange(len(text)) + OVERLAP <= found.first[1:][text]
            opens[whole] = windows[np.repeat(long[count > 0], np.maximum(count - OVERLAP + 1, 1)[count > 0])] % np.uint64(CHUNK_WORDS) == 0
            opens[found.first[:-1][count > 0]] = True
            begin = np.flatnonzero(opens)
            following = np.append(begin[1:], len(text))
            closing = np.append(text[begin[1:]] == text[begin[:-1]], False)
            last = np.where(closing, following + OVERLAP, following) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.rows].take(pa.array(text[begin])), pa.array((following - begin).astype(np.int32)),
                 _texts(_LOWER[part.data], found.start[begin], found.end[last])], names=["lang", "own", "chunk"])


def dictionary(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Distinct chunks of all texts: (lang, own, chunk, times), a null language as ``und``."""
    rows = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("_text"))
    parsed = rows.mapInArrow(_parse, "lang string, own int, chunk string")
    return parsed.groupBy("lang", "own", "chunk").agg(F.count(F.lit(1)).alias("times"))


class Phrases(NamedTuple):
    """Words of many chunks, their piece (no phrase leaves one), and whether a phrase may start there."""
    data: np.ndarray
    words: Words
    piece: np.ndarray
    own: np.ndarray
    times: np.ndarray
    text: np.ndarray


def _read(batch: pa.RecordBatch) -> Iterator[tuple[Phrases, np.ndarray, slice]]:
    """The phrases of each run of chunks, with the first keys: words told apart by language."""
    seeds, own, times = (batch[c].to_numpy() for c in ("seed", "own", "times"))
    for part in slices(batch["chunk"]):
        found = words(part, INSIDE)
        text = per_text(found.first)
        breaks = np.cumsum(~INSIDE[part.data] & (part.data != 32) & (part.data != 9))
        place = np.arange(len(text)) - found.first[:-1][text]
        yield (Phrases(part.data, found, breaks[found.start] + text, place < own[part.rows][text], times[part.rows][text], text),
               mix(found.hashes ^ seeds[part.rows].astype(np.uint64)[text]), part.rows)


def _in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _longer(keys: np.ndarray, found: Phrases, size: int, bitmap: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of phrases of ``size`` words from those one shorter, and where both shorter ones may be frequent."""
    count = max(0, len(keys) - 1)
    inside = found.piece[:count] == found.piece[size - 1:size - 1 + count]
    seen = _in(bitmap, keys)
    return mix(keys[:count] * _STEP + hashes[size - 1:size - 1 + count]), inside & seen[:count] & seen[1:]


def _sums(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first in sorted order, and the sum of its times."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return order[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _frequent_keys(chunks: DataFrame, size: int, bitmap: np.ndarray, least: int) -> DataFrame:
    """Keys of the phrases of ``size`` words that occur ``least`` times or more."""
    shared = chunks.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches):
        bitmap = shared.value
        for batch in batches:
            for found, keys, _ in _read(batch):
                hashes, open_ = keys, np.ones(len(keys), dtype=bool)
                for n in range(2, size + 1):
                    keys, open_ = _longer(keys, found, n, bitmap, hashes)
                use = open_ & found.own[:len(keys)]
                keys, times = keys[use], found.times[:len(use)][use]
                at, sums = _sums(keys, times)
                yield pa.RecordBatch.from_arrays([pa.array(keys[at].astype(np.int64)), pa.array(sums)], names=["key", "times"])

    counts = chunks.mapInArrow(count, "key long, times long")
    return counts.groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= least).select("key")


def _marked(bitmap: np.ndarray, keys: DataFrame) -> np.ndarray:
    """The bitmap with more keys; its size bounds what reaches the driver."""
    at = keys.select(F.col("key").bitwiseAND(64 * len(bitmap) - 1).alias("at"))
    blocks = at.groupBy(F.shiftright("at", 6).alias("block")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 AS int)))").alias("bits")).toArrow()
    bitmap = bitmap.copy()
    bitmap[blocks["block"].to_numpy()] |= blocks["bits"].to_numpy().astype(np.uint64)
    return bitmap


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """All phrases of one to five words that occur ``least`` times or more in a language: (lang, phrase, words, times)."""
    chunks = chunks.withColumn("seed", F.xxhash64("lang"))
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.uint64)
    for size in range(1, MOST_WORDS + 1):
        bitmap = _marked(bitmap, _frequent_keys(chunks, size, bitmap, least))
    shared = chunks.sparkSession.sparkContext.broadcast(bitmap)

    def spell(batches):
        bitmap = shared.value
        for batch in batches:
            for found, keys, rows in _read(batch):
                langs, hashes = batch["lang"][rows], keys
                for size in range(1, MOST_WORDS + 1):
                    open_ = np.ones(len(keys), dtype=bool)
                    if size > 1:
                        keys, open_ = _longer(keys, found, size, bitmap, hashes)
                    use = np.flatnonzero(open_ & found.own[:len(keys)] & _in(bitmap, keys))
                    at, sums = _sums(keys[use], found.times[use])
                    at = use[at]
                    texts = _texts(found.data, found.words.start[at], found.words.end[at + size - 1])
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(found.text[at])), pc.replace_substring_regex(texts, "[ \t]+", " "),
                         pa.array(np.full(len(at), size, dtype=np.int32)), pa.array(sums)], names=["lang", "phrase", "words", "times"])

    spelled = chunks.mapInArrow(spell, "lang string, phrase string, words int, times long")
    return spelled.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def collocations(df: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Words are separated by blanks, and no phrase crosses a mark ``.,;:!?`` or a line end;
    A-Z count as a-z.  For a phrase of two to five words that occurs ``a`` times, each cut in two
    gives ``floor(1000 a n / (l r))`` from the counts of its parts and of all words; the least of
    these, at equal scores the one with the shortest first part, is its score.  A phrase that never
    occurs outside a longer one is left out.  Ties in the ranking go to the more frequent phrase, then by text.

    A null text has no words, a null language is ``und``; repeated rows count each time; other columns are ignored.
    """
    chunks = kept(dictionary(df, text, lang), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    counts = kept(frequent_phrases(chunks, least), "phrases")
    phrases = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def joined(start, length):
        return F.array_join(F.slice("parts", start, length), " ")

    shorter = phrases.where("words > 2").select(
        "lang", F.explode(F.array(*[joined(F.lit(k), F.col("words") - 1) for k in (1, 2)])).alias("phrase"), "times")
    covered = shorter.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    phrases = phrases.join(covered, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("times"))

    cuts = phrases.select("lang", "phrase", "parts", "words", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    whole = {c: F.col(c).cast("decimal(17,0)") for c in ("a", "n", "l", "r")}
    cuts = (cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).join(F.broadcast(totals), "lang")
            .withColumns({"above": whole["a"] * whole["n"] * 1000, "below": whole["l"] * whole["r"]})
            .withColumn("score", F.expr("above div below")))
    least_cut = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least_cut.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
