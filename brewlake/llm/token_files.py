"""Token-id files in patched frame-of-reference blocks.

Documents are encoded with a tokenizer file and their ids stored in ascending
``doc_id`` order.  Ids are cut into blocks of 1,024.  A block keeps its minimum
and packs the differences from it at the bit width of their 90th percentile;
the higher bits of the few larger ones go to an exception list.  Each stored
row holds the blocks of a run of whole documents with the byte offset of every
block, so a reader can decode one block without those before it.

The rows are written as Parquet, so Spark commits, lists and reads them on any
storage.  Columns: ``part`` and ``seq`` (order of the rows), ``doc_ids`` and
``doc_tokens`` (the documents and their id counts), ``n_tokens``,
``block_starts`` and ``payload``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.llm.segments import SegmentEncoder
from brewlake.llm.words import slices

BLOCK = 1024
LANES = 32
PERCENTILE = 90
_HEAD = np.dtype([("base", "<u4"), ("exceptions", "<u2"), ("width", "u1"), ("unused", "u1")])

FILE_SCHEMA = ("part int, seq int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint, "
               "block_starts array<bigint>, payload binary")


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 1,024 values below 2^width as rows of 32 * width 32-bit words."""
    v = values.astype("<u4").reshape(-1, 32, LANES)
    out = np.zeros((len(v), width, LANES), "<u4")
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        out[:, word] |= v[:, i] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= v[:, i] >> np.uint32(32 - shift)
    return out.reshape(len(v), width * LANES)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """Inverse of ``pack_bits``."""
    w = words.reshape(-1, width, LANES)
    out = np.zeros((len(w), 32, LANES), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        out[:, i] = w[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, i] |= w[:, word + 1] << np.uint32(32 - shift)
        out[:, i] &= mask
    return out.reshape(len(w), BLOCK)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed blocks of ``ids`` and the byte offset of each; the last block is filled up with its minimum."""
    blocks = -(-len(ids) // BLOCK)
    full = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    full[:len(ids)] = ids
    full = full.reshape(blocks, BLOCK)
    base = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    diff = full - base[:, None]
    typical = np.partition(diff, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(int)
    parts: list[bytes] = [b""] * blocks
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        low = diff[rows] & np.uint32((1 << int(w)) - 1)
        high = (diff[rows].astype(np.uint64) >> np.uint64(w)).astype("<u4")
        packed = pack_bits(low, int(w))
        for k, row in enumerate(rows.tolist()):
            at = np.flatnonzero(high[k])
            head = np.array([(base[row], len(at), w, 0)], _HEAD)
            parts[row] = head.tobytes() + packed[k].tobytes() + at.astype("<u2").tobytes() + high[k][at].tobytes()
    sizes = np.fromiter(map(len, parts), np.int64, blocks)
    return b"".join(parts), np.cumsum(sizes) - sizes


def decode_blocks(payload: bytes, starts: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of the blocks that begin at ``starts``."""
    data = np.frombuffer(payload, np.uint8)
    starts = np.asarray(starts, np.int64)
    head = data[starts[:, None] + np.arange(_HEAD.itemsize)].reshape(-1).view(_HEAD)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(head["width"][head["width"] > 0]).tolist():
        rows = np.flatnonzero(head["width"] == w)
        size = 4 * LANES * w
        body = data[(starts[rows] + _HEAD.itemsize)[:, None] + np.arange(size)]
        out[rows] = unpack_bits(np.ascontiguousarray(body).view("<u4"), w)
    for row in np.flatnonzero(head["exceptions"]).tolist():
        k, w = int(head["exceptions"][row]), int(head["width"][row])
        at = int(starts[row]) + _HEAD.itemsize + 4 * LANES * w
        where = np.frombuffer(payload, "<u2", k, at)
        out[row, where] |= np.frombuffer(payload, "<u4", k, at + 2 * k) << np.uint32(w)
    return (out + head["base"][:, None]).reshape(-1)[:n]


@lru_cache(maxsize=1)
def library_encoder(tokenizer_file: str) -> SegmentEncoder:
    """Segments encoded by the tokenizers library, without special tokens; kept while the Python process lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    line_end = tokenizer.encode("\n", add_special_tokens=False).ids

    def encode(segments: list[str]) -> list:
        """Plain segments go in one text, a line each, where the line end is a pre-token of its own."""
        bare = [s[s[0] == " ":] for s in segments]
        plain = [len(line_end) == 1 and s != "" and s == s.strip() for s in bare]
        out: list = [None] * len(segments)
        for at in range(0, len(segments), 4096):
            some = [i for i in range(at, min(at + 4096, len(segments))) if plain[i]]
            ids = np.array(tokenizer.encode_batch_fast(["\n".join(segments[i] for i in some) + "\n"],
                                                       add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == line_end[0])
            for i, a, b in zip(some, [0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True):
                out[i] = ids[a:b]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, e in zip(rest, tokenizer.encode_batch_fast([segments[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    return SegmentEncoder(encode)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every document, add ``end_id`` to each, and write the ids to ``path`` by ``doc_id``.

    A null text counts as empty, so its ids are the end id alone.  Rows that repeat a ``doc_id`` are all kept, side
    by side; a null ``doc_id`` comes first.  The tokenizer file must lie where every executor can read it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        for seq, (rows, data, offsets) in enumerate(slices(batches)):
            ids, first = encoder(data, offsets)
            all_ids = np.insert(ids, first[1:], end_id)
            payload, starts = encode_blocks(all_ids)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([rows.column("part")[0].as_py()], pa.int32()), "seq": pa.array([seq], pa.int32()),
                "doc_ids": [rows.column("doc_id").to_pylist()], "doc_tokens": [np.diff(first) + 1],
                "n_tokens": [len(all_ids)], "block_starts": pa.array([starts], pa.list_(pa.int64())), "payload": [payload]})

    (documents.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents stored at ``path``: doc_id, start (ids before it in the whole store), n_tokens and ids."""
    return _read(spark, path, "ids array<bigint>", lambda ids: ids)


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the crc32 of each document's ids (little-endian 32-bit) in place of them."""
    return _read(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    name = column.split()[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, seq, docs, counts, n, starts, payload = (c[row] for c in batch.columns)
                ids = decode_blocks(payload.as_py(), starts.values.to_numpy(), n.as_py())
                counts = counts.values.to_numpy()
                end = np.cumsum(counts)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part.as_py()] * len(counts), pa.int32()),
                    "seq": pa.array([seq.as_py()] * len(counts), pa.int32()),
                    "doc_id": docs.values, "within": end - counts, "n_tokens": counts,
                    name: [value(ids[a:b]) for a, b in zip((end - counts).tolist(), end.tolist())]})

    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    in_part = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    parts = parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens"))
                         .alias("before_part"))  # one row per written partition
    rows = (stored.select("part", "seq", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("before_row"))
            .join(parts, "part").select("part", "seq", (F.col("before_part") + F.col("before_row")).alias("before")))
    return (stored.mapInArrow(decode, f"part int, seq int, doc_id bigint, within bigint, n_tokens bigint, {column}")
            .join(rows, ["part", "seq"])
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", name))
