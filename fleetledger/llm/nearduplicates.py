"""Join documents whose sets of five-word shingles overlap, with a MinHash LSH forest.

Every text gets a MinHash signature for each of several trees; a tree is a trie of
signatures, and texts under one node share a prefix.  The matched prefix starts at
full depth and is shortened until a pair at the threshold meets in some tree with
the target recall.  Texts that share a node, directly or through others, form a
cluster, and within clusters every pair is verified exactly on the full sets.

Copies are handled once: equal word sequences share one representative.  Clusters
are cut into blocks, and a task compares two blocks, so neither a large cluster nor
a frequent passage lands in one task; what leaves a task are counts and one link
per text, never all pairs.

A text of fewer than five words, but not none, has one shingle of all its words.
Null texts and texts without words link to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept, linked_groups
from fleetledger.llm.textarrays import Words, mix, per_text, shingles, slices, words

TREES = 20
FULL_DEPTH = 8
BLOCK = 2048
COLUMNS = 1024
STRIPE = 256
SLICE_BYTES = 1 << 18


def prefix_depth(threshold: float, recall: float) -> int:
    """Shorten the matched prefix from full depth until pairs at the threshold meet often enough."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def _nodes(grams: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """For every text with shingles, the node it reaches in each tree: one row per text."""
    filled = first[:-1][np.diff(first) > 0]
    seeds = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64))
    low, hashed = (grams >> np.uint64(32)).astype(np.uint32), np.empty(len(grams), np.uint32)
    nodes = np.empty((len(filled), TREES), dtype=np.uint64)
    for tree in range(TREES):
        path = np.full(len(filled), tree + 1, dtype=np.uint64)
        for seed in seeds[tree * depth:(tree + 1) * depth]:
            np.bitwise_xor(low, np.uint32(seed >> np.uint64(32)), out=hashed)
            np.multiply(hashed, np.uint32(seed & np.uint64(0xFFFFFFFF)) | np.uint32(1), out=hashed)
            path = mix(path + np.minimum.reduceat(hashed, filled))
        nodes[:, tree] = path
    return nodes


def _copy_hashes(found: Words) -> np.ndarray:
    """One hash for each text's words in order."""
    at = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], np.diff(found.first))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found.hashes + mix(at.astype(np.uint64))), dtype=np.uint64)])
    return mix(total[found.first[1:]] - total[found.first[:-1]]).view(np.int64)


def forest(df: DataFrame, key: str, text: str, size: int, depth: int) -> DataFrame:
    """(key, copy, nodes): a hash of the text's words in order (null without words) and its node in each tree."""
    def place(batches):
        for batch in batches:
            for part in slices(batch.column(1), SLICE_BYTES):
                found = words(part)
                copy = _copy_hashes(found)
                grams, first = shingles(found.hashes, found.first, size)
                known = np.diff(first) > 0
                nodes = _nodes(grams, first, depth) if known.any() else np.zeros((0, TREES), np.uint64)
                cuts = np.concatenate([[0], np.cumsum(known * TREES)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], pa.array(copy, mask=~known),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(nodes.ravel().view(np.int64)))],
                    names=["key", "copy", "nodes"])

    return df.select(key, text).mapInArrow(place, "key long, copy long, nodes array<long>")


def _shingled(size: int):
    """From rows of text, cluster, copy, copies, blocks and block: the text's distinct shingles instead of it.

    A key that several rows repeat brings in other texts than the wanted copy; those go.
    """
    def sets(batches):
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                found = words(part)
                grams, first = shingles(found.hashes, found.first, size)
                of = per_text(first)
                order = np.lexsort((grams, of))
                grams = grams[order]
                new = np.ones(len(grams), dtype=bool)
                new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
                cuts = np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=len(first) - 1))])
                rows = pa.RecordBatch.from_arrays(
                    [batch.column(k)[part.rows] for k in range(1, 6)]
                    + [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(grams[new].view(np.int64)))],
                    names=["cluster", "copy", "copies", "blocks", "block", "grams"])
                yield rows.filter(pa.array(_copy_hashes(found) == rows.column(1).to_numpy()))

    return sets


def _overlaps(sets: list[np.ndarray], rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of ``rows`` with ``others``, from products of 0/1 matrices over the values that sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[value]
    owner, column = owner[shared[value]], column[shared[value]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(rows), len(others)), dtype=np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - low)), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        total += part[rows] @ part[others].T
    return total


def _links(members: list[tuple[int, int, int, np.ndarray]], threshold: float, crossing: bool) -> Iterator[tuple[int, int, int]]:
    """Verify all pairs of (copy, block, copies, shingles): yields copy, least copy linked to it here, and documents linked to it.

    Of two blocks only pairs across are compared.  Whole matrices hold a few bytes a pair; wider numbers are made a few rows at a time.
    """
    keys, blocks, copies = (np.array([m[k] for m in members]) for k in range(3))
    sizes = np.array([len(m[3]) for m in members])
    rows = np.flatnonzero(blocks == blocks[0]) if crossing else np.arange(len(members))
    others = np.flatnonzero(blocks != blocks[0]) if crossing else rows
    common = _overlaps([m[3] for m in members], rows, others)
    near = np.zeros((len(members),) * 2, dtype=bool)
    for low in range(0, len(rows), STRIPE):
        some, at = common[low:low + STRIPE], rows[low:low + STRIPE]
        near[at[:, None], others] = some >= threshold * (sizes[at][:, None] + sizes[others] - some) - 1e-6
    del common
    if crossing:
        near |= near.T
    np.fill_diagonal(near, False)
    linked = np.flatnonzero(near.any(axis=1))
    near, keys, copies = near[np.ix_(linked, linked)], keys[linked], copies[linked]
    stripes = [near[low:low + STRIPE] for low in range(0, len(linked), STRIPE)]
    label = keys.copy()
    while len(label):
        lower = np.minimum(label, np.concatenate([np.where(some, label, np.iinfo(np.int64).max).min(axis=1) for some in stripes]))
        if (lower == label).all():
            break
        label = lower
    links = [count for some in stripes for count in (some @ copies).tolist()]
    yield from zip(keys.tolist(), label.tolist(), links, strict=True)


def _verified(clusters: DataFrame, threshold: float) -> DataFrame:
    """Compare the blocks of each task: rows (cluster, a, b, copy, block, copies, grams), sorted by their first four columns."""
    def compare(batches):
        current, members = None, []

        def result():
            rows = list(_links(members, threshold, current[1] != current[2])) if len(members) > 1 else []
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["copy", "root", "links"])

        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(6)]
            grams, cuts = batch.column(6).flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch.column(6).value_lengths().to_numpy())])
            for k, (cluster, a, b, copy, block, copies) in enumerate(zip(*columns, strict=True)):
                if (cluster, a, b) != current:
                    if len(members) > 1:
                        yield result()
                    current, members = (cluster, a, b), []
                if not members or members[-1][0] != copy:  # a repeated row brings the same text again
                    members.append((copy, block, copies, grams[cuts[k]:cuts[k + 1]].copy()))
        if len(members) > 1:
            yield result()

    return clusters.mapInArrow(compare, "copy long, root long, links long")


def join_similar(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Group documents that are linked by shingle similarity of at least ``threshold``.

    Returns for every row its key (long), ``class_id``, the least key that it is
    linked to directly or through others (itself if none), and ``n_links``, the
    number of other documents that it is similar enough to.
    """
    placed = kept(forest(df, key, text, size, prefix_depth(threshold, recall)), "forest")
    known = placed.where(F.col("copy").isNotNull())
    texts = kept(known.groupBy("copy").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("nodes").alias("nodes")), "texts")
    reached = texts.select("copy", F.explode("nodes").alias("node"))
    shared = reached.groupBy("node").agg(F.min("copy").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A text meets a least text in each of its nodes. It is linked to the first of them, and they to each other:
    # texts of a large group share them, so that hardly more than one link for each text is left.
    met = (reached.join(shared, "node").groupBy("copy").agg(F.collect_set("least").alias("least"))
           .select(F.explode(F.array_union("least", F.array("copy"))).alias("a"), F.array_min("least").alias("b")))
    clusters = linked_groups(met)

    blocks = clusters.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = (clusters.withColumnRenamed("node", "copy").join(blocks, "label").join(texts.drop("nodes"), "copy")
               .select("first", F.col("label").alias("cluster"), "copy", "copies", "blocks", F.pmod(F.xxhash64("copy"), "blocks").alias("block")))
    full = (df.select(F.col(key).cast("long").alias("first"), F.col(text).alias("_text")).join(members, "first")
            .select("_text", "cluster", "copy", "copies", "blocks", "block")
            .mapInArrow(_shingled(size), "cluster long, copy long, copies long, blocks long, block long, grams array<long>"))
    # Each block meets every other one of its cluster once, and itself.
    dealt = (full.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "_other").alias("a"), F.greatest("block", "_other").alias("b"), "copy", "block", "copies", "grams")
             .repartition("cluster", "a", "b").sortWithinPartitions("cluster", "a", "b", "copy"))
    found = kept(_verified(dealt, threshold), "found")
    groups = linked_groups(found.select(F.col("copy").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "copy")
    links = found.groupBy("copy").agg(F.sum("links").alias("links"))
    least = groups.join(texts, "copy").groupBy("label").agg(F.min("first").alias("class_id"))
    classes = (texts.drop("nodes").join(links, "copy", "left").join(groups.join(least, "label"), "copy", "left")
               .select("copy", F.coalesce("class_id", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return placed.select("key", "copy").join(classes, "copy", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
