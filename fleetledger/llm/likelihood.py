"""Score texts with a subword lattice language model.

A word can be cut into pieces of an existing vocabulary in many ways.  The
probability of the word is the sum over all of them, each the product of its
pieces' probabilities; a forward recursion in log space adds them up without
listing them.  Piece probabilities start from the vocabulary's own scores and are
re-estimated ``ROUNDS`` times from the expected counts over all training texts.  The texts
are read once: each round goes through their distinct words, weighted by their counts.

Words seen in training are pieces too: a discounted part of the probability goes
to the counted words, and the rest to the lattice, which spells out any other word.
A text is its words, without ASCII case, and an end.  Null texts count as empty:
they have the end alone.

Frequent words, at most ``1 / FREQUENT`` of them, are looked up where the texts are
read; the counts of all others are joined.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept
from fleetledger.llm.textarrays import SLICE_BYTES, Slice, Words, _byte_values, mix, per_text, slices, sums, words

FREQUENT = 1e-6
ROUNDS = 4
LONG = 256  # bytes from which a word is handled on its own
GATHERED = 1 << 16  # words taken together in an estimation round
END = 0  # stands for the end of a text among word hashes
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.uint64(mix(np.array([77], dtype=np.uint64))[0])
TABLE_BITS = 20


class Pieces(NamedTuple):
    """Hash tables from a piece's hash to its number, searched in turn, and log probabilities (the last for none)."""
    keys: list[np.ndarray]
    numbers: list[np.ndarray]
    logs: np.ndarray
    longest: int
    end: int


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece vocabulary; its scores fall with rank, so a piece starts at a probability inverse to that."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts: dict[bytes, float] = {}
    for k in range(model.get_piece_size()):
        if model.is_byte(k):
            texts.setdefault(bytes([int(model.id_to_piece(k)[3:5], 16)]).lower(), 1e-6)
        elif not (model.is_control(k) or model.is_unknown(k)):
            piece = model.id_to_piece(k).replace("▁", " ").encode().lower()
            if b" " not in piece[1:]:
                texts[piece] = max(texts.get(piece, 0), 1 / (10 - model.get_score(k)))
    texts.setdefault(b" ", 1e-3)
    hashes = np.array([_hash(p) for p in texts], dtype=np.uint64)
    left, keys, numbers = np.arange(len(texts)), [], []
    while len(left):  # pieces that want a taken place go to the next table
        place = (hashes[left] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        _, chosen = np.unique(place, return_index=True)
        keys.append(np.zeros(1 << TABLE_BITS, np.uint64))
        numbers.append(np.full(1 << TABLE_BITS, len(texts) + 1, np.int32))
        keys[-1][place[chosen]], numbers[-1][place[chosen]] = hashes[left[chosen]], left[chosen]
        left = np.delete(left, chosen)
    weights = np.array([*texts.values(), 1e-2])
    return Pieces(keys, numbers, np.append(np.log(weights / weights.sum()), -np.inf), max(map(len, texts)), len(texts))


def _hash(piece: bytes) -> int:
    values = [int(_SPACE) if c == 32 else int(_byte_values()[c]) for c in piece]
    total = sum(v * pow(_BASE, k, 1 << 64) for k, v in enumerate(values)) % (1 << 64)
    return int(mix(np.array([(total + len(piece)) % (1 << 64)], dtype=np.uint64))[0])


def piece_numbers(pieces: Pieces, hashes: np.ndarray, length: int) -> np.ndarray:
    """The piece with each hash of ``length`` bytes, or one past the last."""
    hashes = mix(hashes + np.uint64(length))
    place = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    out = np.full(len(hashes), pieces.end + 1, np.int32)
    for keys, numbers in zip(pieces.keys, pieces.numbers, strict=True):
        hit = keys[place] == hashes
        out[hit] = numbers[place[hit]]
    return out


class Lattice:
    """All cuts of distinct words into pieces, built position by position for all words at once."""

    def __init__(self, pieces: Pieces, part: Slice, start: np.ndarray, end: np.ndarray):
        size = end - start + 1  # with the space before the word
        self.order = np.argsort(-size, kind="stable")
        start, size = start[self.order], size[self.order]
        self.pieces, self.size = pieces, size
        offsets = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
        source = np.repeat(start, size) + place - 1
        values = np.where(place == 0, _SPACE, _byte_values()[part.data[np.maximum(source, 0)]])
        self.bytes, self.offsets = values, offsets[:-1]
        self.active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
        self.arcs: list[list[np.ndarray]] = []  # by end position: the piece number for each length

        running: list[np.ndarray] = []  # hashes of the last bytes, by length
        for position, count in enumerate(self.active):
            value = values[self.offsets[:count] + position]
            # hash(x + c) = hash(x) + c * base ^ length, kept for each open start
            running = [value] + [h[:count] + value * np.uint64(pow(_BASE, k, 1 << 64)) for k, h in enumerate(running[:pieces.longest - 1], 1)]
            self.arcs.append([piece_numbers(pieces, h, k) for k, h in enumerate(running, 1)])

    def forward(self) -> list[np.ndarray]:
        """Log probability of each word's first bytes, by their number."""
        alpha = [np.zeros(len(self.size))]
        for position, arcs in enumerate(self.arcs, 1):
            count = self.active[position - 1]
            terms = np.stack([alpha[position - k][:count] + self.pieces.logs[a] for k, a in enumerate(arcs, 1)])
            alpha.append(_log_sum(terms))
        return alpha

    def totals(self, alpha: list[np.ndarray]) -> np.ndarray:
        """Log probability of each word, in the order given."""
        out = np.zeros(len(self.size))
        for position, count in enumerate(self.active, 1):
            after = self.active[position] if position < len(self.active) else 0
            out[self.order[after:count]] = alpha[position][after:count]
        return out

    def expected(self, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all cuts of words that occur ``counts`` times."""
        alpha, counts = self.forward(), counts[self.order]
        total = self.totals(alpha)[self.order]
        beta = [np.full(c, -np.inf) for c in [len(self.size), *self.active]]
        uses = np.zeros(self.pieces.end + 2)
        for position in range(len(self.active), 0, -1):
            count = self.active[position - 1]
            after = self.active[position] if position < len(self.active) else 0
            beta[position][after:count] = 0
            for k, arcs in enumerate(self.arcs[position - 1], 1):
                passed = self.pieces.logs[arcs] + beta[position]
                some = np.flatnonzero(passed > -np.inf)
                uses += np.bincount(arcs[some], weights=counts[some] * np.exp(alpha[position - k][some] + passed[some] - total[some]), minlength=len(uses))
                beta[position - k][some] = np.logaddexp(beta[position - k][some], passed[some])
        return uses


def _log_sum(terms: np.ndarray) -> np.ndarray:
    top = terms.max(axis=0)
    return top + np.log(np.exp(terms - np.where(np.isfinite(top), top, 0)).sum(axis=0)) if len(terms) > 1 else terms[0]


class LongWord:
    """All cuts of one long word into pieces: only the pieces that occur in it are kept, so its cost grows with its length."""

    def __init__(self, pieces: Pieces, word: np.ndarray):
        values = np.concatenate([[_SPACE], _byte_values()[word]])
        self.pieces, self.size, found = pieces, len(values), []
        hashes = np.zeros(len(values), np.uint64)  # of the bytes from each position on, by length
        for length in range(1, min(pieces.longest, len(values)) + 1):
            hashes = hashes[:len(values) - length + 1] + values[length - 1:] * np.uint64(pow(_BASE, length - 1, 1 << 64))
            numbers = piece_numbers(pieces, hashes, length)
            start = np.flatnonzero(numbers <= pieces.end)
            found.append((start, start + length, numbers[start]))
        self.start, self.end, self.number = (np.concatenate(column) for column in zip(*found, strict=True))

    def _sweep(self, source: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of all ways from position 0 to each position, along arcs from ``source`` to ``target``."""
        order = np.argsort(target, kind="stable")
        first = np.searchsorted(target[order], np.arange(self.size + 2)).tolist()
        source, logs = source[order].tolist(), self.pieces.logs[self.number[order]].tolist()
        reached = [0.0] + [-math.inf] * self.size
        for position in range(1, self.size + 1):
            terms = [reached[source[arc]] + logs[arc] for arc in range(first[position], first[position + 1])]
            top = max(terms, default=-math.inf)
            if top > -math.inf:
                reached[position] = top + math.log(sum(math.exp(t - top) for t in terms))
        return np.array(reached)

    def total(self) -> float:
        return self._sweep(self.start, self.end)[-1]

    def expected(self, count: float) -> np.ndarray:
        before, after = self._sweep(self.start, self.end), self._sweep(self.size - self.end, self.size - self.start)[::-1]
        share = np.exp(before[self.start] + self.pieces.logs[self.number] + after[self.end] - before[-1])
        return np.bincount(self.number, weights=count * share, minlength=self.pieces.end + 2)


def spelled(pieces: Pieces, part: Slice, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log probability of each word, over all its cuts."""
    long, logs = end - start >= LONG, np.zeros(len(start))
    lattice = Lattice(pieces, part, start[~long], end[~long])
    logs[~long] = lattice.totals(lattice.forward())
    logs[long] = [LongWord(pieces, part.data[a:b]).total() for a, b in zip(start[long], end[long], strict=True)]
    return logs


def expected_uses(pieces: Pieces, part: Slice, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in words that occur ``counts`` times."""
    long = end - start >= LONG
    uses = Lattice(pieces, part, start[~long], end[~long]).expected(counts[~long])
    for a, b, n in zip(start[long], end[long], counts[long], strict=True):
        uses += LongWord(pieces, part.data[a:b]).expected(n)
    return uses


class Model(NamedTuple):
    """What scoring needs: re-estimated pieces, frequent words with counts, all counts as a table, and totals."""
    pieces: Pieces
    frequent: np.ndarray
    frequent_counts: np.ndarray
    counts: DataFrame
    tokens: int
    distinct: int
    discount: float

    @property
    def spare(self) -> float:
        """Probability left for the lattice."""
        return self.discount * self.distinct / self.tokens if self.tokens else 1.0


def _distinct(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(found.hashes, return_index=True, return_inverse=True, return_counts=True)


def _estimated(pieces: Pieces, uses: np.ndarray) -> Pieces:
    expected = uses[:pieces.end + 1] + 0.01
    return pieces._replace(logs=np.append(np.log(expected / expected.sum()), -np.inf))


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """Distinct words of all texts in lower case, with their hashes: (hash, word, n).  The end of a text has no letters."""
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([""]), pa.array([batch.num_rows])], names=names)
            for part in slices(batch.column(0)):
                found = words(part)
                hashes, at, _, n = _distinct(found)
                size = found.end[at] - found.start[at]
                offsets = np.concatenate([[0], np.cumsum(size)])
                letters = part.data[np.arange(offsets[-1]) + np.repeat(found.start[at] - offsets[:-1], size)]
                letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
                text = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), text, pa.array(n)], names=names)

    names = ["hash", "word", "n"]
    return df.select(text).mapInArrow(count, "hash long, word string, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together to tables of ``GATHERED`` rows or more."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= GATHERED:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting).combine_chunks()


def estimate(counted: DataFrame, pieces: Pieces) -> Pieces:
    """Re-estimate the pieces' probabilities ``ROUNDS`` times from all counted words.

    A round returns one number for each piece of the vocabulary to the driver.
    """
    context = counted.sparkSession.sparkContext
    tables = context.broadcast(pieces)
    for _ in range(ROUNDS):
        logs = context.broadcast(pieces.logs)

        def expect(batches, logs=logs):
            current = tables.value._replace(logs=logs.value)
            uses = np.zeros(current.end + 2)
            for table in _gathered(batches):
                counts = table["n"].to_numpy()
                for part in slices(table["word"].chunk(0), SLICE_BYTES // 4):
                    start, end, n = part.offsets[:-1], part.offsets[1:], counts[part.rows]
                    filled = end > start
                    uses[current.end] += n[~filled].sum()
                    uses += expected_uses(current, part, start[filled], end[filled], n[filled])
            some = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(uses[some])], names=["piece", "uses"])

        found = counted.select("word", "n").mapInArrow(expect, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.zeros(pieces.end + 2)
        uses[found["piece"].to_numpy(dtype=np.int64)] = found["uses"]
        pieces = _estimated(pieces, uses)
    return pieces


def learn(df: DataFrame, pieces: Pieces, text: str = "text") -> Model:
    """Count the words of all texts of ``df`` and estimate the pieces from them."""
    counted = kept(word_counts(df, text), "counts")
    totals = counted.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct"),
                         F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    tokens = int(totals.tokens or 0)
    counts = counted.select("hash", F.col("n").alias("count"))
    frequent = counts.where(F.col("count") >= max(1.0, FREQUENT * tokens)).toPandas()
    hashes = frequent["hash"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    discount = max(0.1, min(0.9, totals.once / max(1, totals.once + 2 * totals.twice)))
    return Model(estimate(counted, pieces) if tokens else pieces, hashes[order],
                 frequent["count"].to_numpy(dtype=np.int64)[order], counts, tokens, totals.distinct, discount)


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts.

    Returns for every distinct key ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` (word frequencies with half a count added to each)
    and ``score`` (the model's).  Rows that repeat a key are added up.
    """
    pieces, spare, discount, tokens = model.pieces, model.spare, model.discount, max(1, model.tokens)
    total = model.tokens + 0.5 * (model.distinct + 1)
    shared = df.sparkSession.sparkContext.broadcast((pieces, model.frequent, model.frequent_counts))

    def search(batches):
        pieces, frequent, counts = shared.value

        def count_of(hashes):
            place = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
            return np.where(frequent[place] == hashes, counts[place], 0) if len(frequent) else np.zeros(len(hashes), np.int64)

        def model_log(n, spelled):
            return np.log10(np.maximum(n - discount, 0) / tokens + spare * spelled + 1e-300)

        end = count_of(np.array([END], np.uint64))
        end_scores = np.log10((end + 0.5) / total)[0], model_log(end, np.exp(pieces.logs[pieces.end]))[0]
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part)
                hashes, at, which, _ = _distinct(found)
                logs = spelled(pieces, part, found.start[at], found.end[at])
                n = count_of(hashes)
                here = (n > 0)[which]
                known = lambda values: sums(np.where(here, values[which], 0), found.first)
                keys, size = batch.column(0)[part.rows], len(found.first) - 1
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.nulls(size, pa.int64()), pa.array(np.diff(found.first) + 1), pa.array(known(n > 0).astype(np.int64) + int(end[0] > 0)),
                     pa.array(known(np.log10((n + 0.5) / total)) + end_scores[0]), pa.array(known(model_log(n, np.exp(logs))) + end_scores[1])],
                    names=names)
                rare = np.flatnonzero(~here)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(per_text(found.first)[rare])), pa.array(found.hashes[rare].view(np.int64)), pa.nulls(len(rare), pa.int64()),
                     pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.float64()), pa.array(logs[which[rare]])], names=names)

    names = [key, "hash", "tokens", "known", "base", "own"]
    rows = df.select(key, text).mapInArrow(search, f"`{key}` {df.schema[key].dataType.simpleString()}, hash long, tokens long, known long, base double, own double")
    rows = rows.join(model.counts, "hash", "left")
    n, rare = F.coalesce("count", F.lit(0)), F.col("hash").isNotNull()
    seen = F.greatest(n - discount, F.lit(0.0)) / tokens
    # An unseen word may be too unlikely for a double: its logarithm is taken from the lattice's own.
    own = F.when(n > 0, F.log10(seen + spare * F.exp("own"))).otherwise(F.col("own") / float(np.log(10)) + float(np.log10(spare)))
    return rows.groupBy(key).agg(
        F.sum("tokens").alias("n_tokens"), F.sum(F.when(rare, (n > 0).cast("long")).otherwise(F.col("known"))).alias("n_known"),
        F.sum(F.when(rare, F.log10((n + 0.5) / total)).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(rare, own).otherwise(F.col("own"))).alias("score"))
