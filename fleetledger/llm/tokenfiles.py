"""Token ids of documents in compressed byte planes, with an index of the chunks.

Documents are sorted by id into ranges.  The ids of a range form one sequence,
cut into chunks of a fixed number of ids.  Each chunk is transposed into its four
byte planes (all lowest bytes first, and so on), and every plane is compressed
with Zstandard: the high planes are nearly constant and shrink to almost nothing.

The files are Parquet, one row per chunk:

* ``range``, ``start``, ``size``: where the chunk's ids lie in its range's sequence;
* ``doc_ids``, ``doc_numbers``, ``doc_sizes``: the documents in the chunk, their
  number in the range, and how many of the chunk's ids are theirs;
* ``planes``: the four compressed planes.

A null text counts as empty; a document has its end id at least.  Repeated
document ids are separate documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.tokenids import column_encoder

CHUNK_IDS = 1 << 17
CHUNKS = ("range int, start long, size long, doc_ids array<long>, doc_numbers array<long>, doc_sizes array<long>, "
          "planes array<binary>")
_POLYNOMIAL = 0xEDB88320


def _transposed(ids: bytes) -> list[bytes]:
    planes = np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4).T
    return [zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(p)) for p in planes]


def _restored(planes: list[bytes]) -> bytes:
    planes = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), dtype=np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(planes).T).tobytes()


def _chunks(documents: Iterator[tuple[int, bytes]], shard: int) -> Iterator[pa.RecordBatch]:
    """Cut the ids of consecutive documents into chunks."""
    schema = pa.schema([("range", pa.int32()), ("start", pa.int64()), ("size", pa.int64())]
                       + [(n, pa.list_(pa.int64())) for n in ("doc_ids", "doc_numbers", "doc_sizes")] + [("planes", pa.list_(pa.binary()))])
    start, room, parts, inside = 0, 4 * CHUNK_IDS, [], []

    def closed() -> pa.RecordBatch:
        size = CHUNK_IDS - room // 4
        row = [shard, start, size, *map(list, zip(*inside, strict=True)), _transposed(b"".join(parts))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    for number, (doc, ids) in enumerate(documents):
        at = 0
        while at < len(ids):
            part = ids[at:at + room]
            parts.append(part)
            inside.append((doc, number, len(part) // 4))
            at, room = at + len(part), room - len(part)
            if not room:
                yield closed()
                start, room, parts, inside = start + CHUNK_IDS, 4 * CHUNK_IDS, [], []
    if parts:
        yield closed()


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending key order to ``path``.

    ``tokenizer`` is the path of a tokenizer's JSON file, read once on the driver.
    """
    definition = df.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        encoder = column_encoder(definition.value)

        def documents():
            for batch in batches:
                for part in encoder.encode(batch.column(1)):
                    for doc, a, b in zip(batch.column(0)[part.rows].to_pylist(), part.first, part.first[1:], strict=False):
                        yield doc, part.ids[a:b].tobytes() + end

        yield from _chunks(documents(), TaskContext.get().partitionId())

    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.select(key, text).repartitionByRange(ranges, key).sortWithinPartitions(key, F.xxhash64(text))
     .mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(path))


def _shifted(crc: int, size: int) -> int:
    """The CRC register after ``size`` more zero bytes: a product of powers of x modulo the CRC polynomial."""
    def times(a: int, b: int) -> int:
        product = 0
        for bit in range(31, -1, -1):
            if a >> bit & 1:
                product ^= b
            b = b >> 1 ^ (_POLYNOMIAL if b & 1 else 0)
        return product

    power, bits = 1 << 30, 8 * size  # x to the 1
    while bits:
        if bits & 1:
            crc = times(power, crc)
        power, bits = times(power, power), bits >> 1
    return crc


def joined_crc(parts: list[tuple[int, int]]) -> int:
    """CRC-32 of consecutive pieces of bytes from the (size, CRC-32) of each."""
    total = 0
    for size, crc in parts:
        total = _shifted(total, size) ^ crc
    return total


def read_token_sums(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids_crc32) per document.

    ``start`` counts the ids of all documents before it in the files, and
    ``ids_crc32`` covers its ids as little-endian 32-bit numbers.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)

    def parts(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, cuts = _restored(row["planes"]), np.concatenate([[0], np.cumsum(row["doc_sizes"])]).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "range": pa.array([row["range"]] * len(row["doc_ids"]), pa.int32()),
                    "number": pa.array(row["doc_numbers"], pa.int64()), "at": pa.array([row["start"] + c for c in cuts[:-1]], pa.int64()),
                    "size": pa.array(row["doc_sizes"], pa.int64()),
                    "crc": pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])], pa.int64())})

    def whole(pieces: pd.Series) -> pd.Series:
        return pieces.map(lambda p: int(p[0]["crc"]) if len(p) == 1 else joined_crc([(4 * int(x["size"]), int(x["crc"])) for x in p]))

    pieces = chunks.mapInArrow(parts, "doc_id long, range int, number long, at long, size long, crc long")
    documents = pieces.groupBy("range", "number", "doc_id").agg(
        F.min("at").alias("at"), F.sum("size").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("at", "size", "crc"))).alias("pieces"))
    ranges = chunks.groupBy("range").agg(F.sum("size").alias("own"))
    before = ranges.select("range", (F.sum("own").over(Window.orderBy("range")) - F.col("own")).alias("before"))
    return documents.join(before, "range").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", F.pandas_udf(whole, "long")("pieces").alias("ids_crc32"))
