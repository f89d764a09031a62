"""Token ids in files that give quick access to single short documents.

A file is a Parquet table of blocks in ascending ``doc_id`` order. A block holds
one zstandard frame per document in a row, an index of where each begins and how
many ids it has, and the hash of the dictionary that all frames share. The
dictionary makes short documents compress well on their own. Parquet's range
statistics lead to a document's block, the index to its frame.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid.llm.common import map_arrow, shuffle_partitions
from voltgrid.llm.tokens import shared_encoder

DICTIONARY_BYTES = 65_536
# The dictionary learns from this many documents of at most this many bytes; it affects size, never content.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1000, 16_384
# A block closes when its frames reach this size.
BLOCK_BYTES = 1_000_000

BLOCKS = ("part int, block int, first_id bigint, last_id bigint, tokens bigint, doc_ids array<bigint>, "
          "offsets array<bigint>, counts array<bigint>, dictionary_hash string, frames binary")
_KIND = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("dictionary_hash", pa.string()), ("frames", pa.binary())])


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A zstandard dictionary from the id arrays of a fixed sample of short documents; empty if they are too few."""
    import zstandard

    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES).withColumn("order", F.xxhash64("doc_id", "text"))
    # Tasks first send the driver hashes alone, then only the texts of the sample.
    last = short.select("order").orderBy("order").limit(SAMPLE_DOCUMENTS).agg(F.max("order")).first()[0]
    rows = short.where(F.col("order") <= last).select("text").limit(SAMPLE_DOCUMENTS).collect()
    encoder = shared_encoder(definition)
    samples = [ids for row in rows if (ids := encoder.encode(row.text))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_blocks(batches: Iterator[pa.RecordBatch], definition: str, end_id: int,
                  dictionary: bytes) -> Iterator[pa.RecordBatch]:
    import zstandard

    encoder, end = shared_encoder(definition), pack("<I", end_id)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    digest, part, number = hashlib.sha256(dictionary).hexdigest(), TaskContext.get().partitionId(), 0
    doc_ids, offsets, counts, frames, size = [], [], [], [], 0

    def block() -> pa.RecordBatch:
        known = [i for i in doc_ids if i is not None]
        row = (part, number, min(known, default=None), max(known, default=None), sum(counts), doc_ids, offsets, counts,
               digest, b"".join(frames))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _KIND)], schema=_KIND)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py() or "") + end
            frame = compressor.compress(ids)
            doc_ids.append(doc_id)
            offsets.append(size)
            counts.append(len(ids) // 4)
            frames.append(frame)
            size += len(frame)
            if size >= BLOCK_BYTES:
                yield block()
                number += 1
                doc_ids, offsets, counts, frames, size = [], [], [], [], 0
    if doc_ids:
        yield block()


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 2) -> None:
    """Writes each document's ids and ``end_id``, in ascending ``doc_id`` order, to ``folder``.

    Null and empty texts are their end id alone. Null ids come first; rows with
    the same id follow each other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    dictionary = train_dictionary(docs, definition)
    spark = docs.sparkSession
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "hash string, dictionary binary").write.parquet(
        f"{folder}/dictionary")
    ordered = docs.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    run = partial(_write_blocks, definition=definition, end_id=end_id, dictionary=dictionary)
    map_arrow(ordered, run, BLOCKS).write.parquet(f"{folder}/blocks")


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    return tuple(spark.read.parquet(f"{folder}/dictionary").first())


def _decompressor(dictionary: bytes):
    import zstandard

    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _read_blocks(batches: Iterator[pa.RecordBatch], dictionary: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    """Each document's place in its block, its number of ids and their CRC-32, from the frames themselves."""
    decompressor = _decompressor(dictionary[1])
    for batch in batches:
        for row in range(len(batch)):
            part, block, doc_ids, offsets, digest, frames = (column[row] for column in batch.columns)
            if digest.as_py() != dictionary[0]:
                raise ValueError("the block was written with another dictionary")
            data, begins = memoryview(frames.as_buffer()), offsets.as_py()
            counts, sums = [], []
            for begin, end in zip(begins, [*begins[1:], len(data)]):
                ids = decompressor.decompress(data[begin:end])
                counts.append(len(ids) // 4)
                sums.append(zlib.crc32(ids))
            before = np.cumsum([0, *counts[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(counts), pa.int32()), pa.array([block.as_py()] * len(counts), pa.int32()),
                 doc_ids.values, pa.array(before, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                names=["part", "block", "doc_id", "before", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # Blocks are summed within a part and parts among each other, so no task sees all blocks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("tokens").over(inside), F.lit(0)).alias("block_start"))
    read = map_arrow(blocks.select("part", "block", "doc_ids", "offsets", "dictionary_hash", "frames"),
                     partial(_read_blocks, dictionary=_dictionary(spark, folder)),
                     "part int, block int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["part", "block"]).join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents with this id, read from their frames alone."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    each = blocks.select("frames", "offsets", F.posexplode("doc_ids").alias("place", "doc_id")).where(F.col("doc_id") == doc_id)
    begin = F.get("offsets", F.col("place"))
    end = F.coalesce(F.get("offsets", F.col("place") + 1), F.octet_length("frames"))
    frames = each.select(F.substring("frames", (begin + 1).cast("int"), (end - begin).cast("int")).alias("frame")).collect()
    decompressor = _decompressor(_dictionary(spark, folder)[1])
    return [np.frombuffer(decompressor.decompress(bytes(row.frame)), "<u4") for row in frames]
