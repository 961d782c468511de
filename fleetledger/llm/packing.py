"""Training sequences of bounded length, cut from documents in their order.

The ids of consecutive documents form one stream.  Dynamic programming chooses where to
cut it: the cost of a sequence is its padding, a small fixed cost, and a penalty for a cut
inside a document, less at the end of a sentence than elsewhere.  Every possible cut takes
the cheapest start among those within reach, which a monotone queue keeps at its head, or
one that lies a power of two back, since such a sequence needs no padding.

Each partition of the input is packed by itself, so nothing is shuffled, and a task
holds a few megabytes of text at a time.  Only the last tokens of a partition may be cut
anywhere: they are split into powers of two rather than padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tokenids import column_encoder

SEQUENCE_COST = 16    # in tokens, like the penalties
SENTENCE_PENALTY = 8
INNER_PENALTY = 48
INNER_STEP = 64       # a longer sentence may be cut after every so many tokens
CLOSING = ".!?…。！？"
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Run(NamedTuple):
    """Ids of consecutive documents: ``first`` has where each begins, and the end of the last.

    ``done`` ids of the first document lie in sequences before the run.
    """
    keys: pa.Array
    ids: np.ndarray
    first: np.ndarray
    done: int


def possible_cuts(run: Run, closing: np.ndarray, size: int, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the run may be cut, from its start to its end, and the penalty of each."""
    total = len(run.ids)
    penalty = np.full(total + 1, -1, dtype=np.int64)
    penalty[1:][closing[run.ids]] = SENTENCE_PENALTY
    penalty[run.first] = 0
    at = np.flatnonzero(penalty >= 0)
    for begin, end in zip(at[:-1][np.diff(at) > INNER_STEP], at[1:][np.diff(at) > INNER_STEP], strict=True):
        penalty[begin + INNER_STEP:end:INNER_STEP] = INNER_PENALTY
    if last:
        tail = penalty[max(0, total - size):]
        tail[tail < 0] = INNER_PENALTY
    penalty[0] = 0
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> np.ndarray:
    """The cheapest way from the first to the last position in steps of at most ``size``.

    A step pads its sequence to ``size``, unless its length is a power of two.
    Neighbouring positions must lie within ``size`` of each other.
    """
    count = len(at)
    index = np.full(int(at[-1]) + 1, -1, dtype=np.int64)
    index[at] = np.arange(count)
    exact = []
    for power in (1 << k for k in range(size.bit_length()) if 1 << k < size):
        ends = np.flatnonzero(at >= power)
        starts = index[at[ends] - power]
        exact.append(np.stack([ends, starts])[:, starts >= 0])
    exact = np.concatenate([*exact, [[count], [0]]], axis=1)
    ends, starts = exact[:, np.argsort(exact[0], kind="stable")].tolist()
    places, penalties = at.tolist(), penalty.tolist()
    cost, origin, value = [0] * count, [0] * count, [0] * count  # value: cost plus place, which orders starts for any end
    queue, head, k = [0], 0, 0
    for j in range(1, count):
        place = places[j]
        while places[queue[head]] < place - size:
            head += 1
        start = queue[head]
        best = value[start] + size - place
        while ends[k] == j:
            if cost[starts[k]] < best:
                start, best = starts[k], cost[starts[k]]
            k += 1
        cost[j], origin[j] = best + SEQUENCE_COST + penalties[j], start
        value[j] = cost[j] + place
        while len(queue) > head and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    cuts = [count - 1]
    while cuts[-1]:
        cuts.append(origin[cuts[-1]])
    return at[cuts[::-1]]


def _joined(rest: Run | None, part: Run) -> Run:
    if rest is None:
        return part
    return Run(pa.concat_arrays([rest.keys, part.keys]), np.concatenate([rest.ids, part.ids]),
               np.concatenate([rest.first[:-1], part.first + len(rest.ids)]), rest.done)


def _after(run: Run, place: int) -> Run | None:
    """What a run holds from a position on."""
    if place == len(run.ids):
        return None
    doc = int(np.searchsorted(run.first, place, side="right")) - 1
    done = place - int(run.first[doc]) + (run.done if doc == 0 else 0)
    return Run(run.keys[doc:], run.ids[place:], np.maximum(run.first[doc:] - place, 0), done)


def _pieces(run: Run, cuts: np.ndarray, sequence: int, sizes: np.ndarray) -> list[pa.Array]:
    """What each document has in each sequence; ``sizes`` are those of whole documents."""
    edges = np.union1d(run.first[run.first < cuts[-1]], cuts)
    begin, length = edges[:-1], np.diff(edges)
    doc = np.searchsorted(run.first, begin, side="right") - 1
    window = np.searchsorted(cuts, begin, side="right") - 1
    start = begin - run.first[doc] + np.where(doc == 0, run.done, 0)
    ids = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(run.ids[:edges[-1]])])
    return [run.keys.take(pa.array(doc)), *map(pa.array, (start, length, sizes[doc], sequence + window, begin - cuts[window])), ids]


def pack(parts: Iterator[Run], closing: np.ndarray, size: int, sequence: int) -> Iterator[list[pa.Array]]:
    """Pack consecutive runs; sequences are numbered from ``sequence`` on."""
    rest, part = None, next(parts, None)
    while part is not None:
        run, part = _joined(rest, part), next(parts, None)
        cuts = best_cuts(*possible_cuts(run, closing, size, last=part is None), size)
        if part is not None:  # the last sequences may still change with what follows
            cuts = cuts[cuts <= max(0, len(run.ids) - 2 * size)]
        if len(cuts) > 1:
            sizes = np.diff(run.first)
            sizes[0] += run.done
            yield _pieces(run, cuts, sequence, sizes)
            sequence += len(cuts) - 1
        rest = _after(run, int(cuts[-1]))


def closing_tokens(definition: str) -> np.ndarray:
    """Whether each id of a tokenizer (JSON) can end a sentence."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    count = max(tokenizer.get_vocab().values()) + 1
    texts = tokenizer.decode_batch([[i] for i in range(count)], skip_special_tokens=False)
    return np.array([any(mark in text for mark in CLOSING) for text in texts])


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, size: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the ids of all texts, each with ``end_id`` after it, into sequences of at most ``size`` ids.

    Returns one row per piece of a document in a sequence: the key, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens`` (of the whole document),
    ``sequence_id``, ``offset`` (where the piece begins in its sequence) and ``ids``
    (little-endian 32-bit numbers).  ``tokenizer`` is the path of a tokenizer's JSON file.

    Documents keep the order in which they are read.  A null text counts as empty and has
    its end id only; repeated rows and keys are documents of their own; other columns are ignored;
    an empty table gives no rows.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    shared = df.sparkSession.sparkContext.broadcast((definition, closing_tokens(definition)))
    rows = df.select(F.col(key), F.col(text).cast("string").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def run(batches):
        definition, closing = shared.value
        encoder = column_encoder(definition)
        closing = closing.copy()
        closing[end_id] = False

        def runs():
            for batch in batches:
                for part in encoder.encode(batch.column(1)):
                    first = part.first + np.arange(len(part.first))
                    ids = np.insert(part.ids, part.first[1:], end_id).astype("<u4")
                    yield Run(batch.column(0)[part.rows], ids, first, 0)

        for columns in pack(runs(), closing, size, TaskContext.get().partitionId() << 32):
            yield pa.RecordBatch.from_arrays(columns, names=[key, *(f.split()[0] for f in PIECES.split(", "))])

    return rows.mapInArrow(run, f"`{key}` {kind}, {PIECES}")
