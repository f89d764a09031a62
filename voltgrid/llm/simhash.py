"""Near-duplicate documents by SimHash and an anchor code.

Texts whose 64-bit fingerprints differ in at most ``max_distance`` = 3 bits are
linked. Comparing all pairs is out of the question, so fingerprints meet at
anchors. Of two halves, one differs in at most one bit. The codewords of the
perfect Hamming code of length 31 cover all values of a half within one bit.
So a half and its neighbour meet at the codeword nearest to one of them, which
is within covering radius plus threshold, two bits, of the other. Each
fingerprint is copied to all codewords within two bits of either half (16 for
each), and fingerprints are compared per anchor.

Equal fingerprints count once. Each anchor passes on a spanning forest, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import (NO_ID, connected_components, keyed, map_arrow, one_row_per_key, real_id,
                                 shuffle_partitions)
from voltgrid.llm.links import join_labels

SEED = 42
HASHES_AT_ONCE = 100_000
MAX_DISTANCE = 3


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of word shingles: a bit is set if it is set in over half of the shingles' XXH64 values.

    A-Z count as a-z. A text with fewer words has one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = text.encode().lower().split()
    if len(words) <= shingle_words:
        return int.from_bytes(xxh64_digest(b" ".join(words), SEED)) if words else 0
    columns = [words[i:] for i in range(shingle_words)]
    shingles = zip(*columns)
    total = len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for first in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - first)
        digests = b"".join([xxh64_digest(b" ".join(next(shingles)), SEED) for _ in range(size)])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.fromiter((fingerprint(text.as_py() or "", shingle_words) for text in batch.column(2)),
                             np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values.view(np.int64))],
                                         names=["id", "hash", "fingerprint"])


def _flips() -> np.ndarray:
    """Row s: what turns a 31-bit value with syndrome s into each codeword within two bits."""
    bit = [0] + [1 << i for i in range(31)]  # places count from 1
    rows = [[0] * 16]
    for s in range(1, 32):
        rows.append([bit[s]] + [bit[i] | bit[i ^ s] for i in range(1, 32) if i ^ s and i < i ^ s])
    return np.array(rows, np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies each fingerprint to the codewords within two bits of either half's lower 31 bits."""
    flips = _flips()
    checks = [sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1) for j in range(5)]
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        for half in (0, 1):
            value = fingerprints >> (32 * half) & 0x7FFFFFFF
            syndrome = sum((np.bitwise_count(value & check) & 1).astype(np.int64) << j for j, check in enumerate(checks))
            near = value[:, None] ^ flips[syndrome]
            new = np.ones(near.shape, bool)
            new[syndrome == 0, 1:] = False  # a codeword has no other within two bits
            yield pa.RecordBatch.from_arrays(
                [pa.array((near | half << 31)[new]), pa.array(np.repeat(fingerprints, new.sum(1)))],
                names=["anchor", "fingerprint"])


def _compare(anchors: np.ndarray, fingerprints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links members of each run of equal anchors that are close; one link for each joined member."""
    label = np.arange(len(anchors))
    left, step = np.arange(len(anchors)), 1
    while True:
        left = left[left + step < len(anchors)]
        left = left[anchors[left] == anchors[left + step]]
        if not len(left):
            break
        close = left[np.bitwise_count(fingerprints[left] ^ fingerprints[left + step]) <= max_distance]
        if len(close):
            label = join_labels(label, close, close + step)
        step += 1
    joined = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(fingerprints[joined]), pa.array(fingerprints[label[joined]])],
                                      names=["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compares rows sorted by anchor; an anchor's rows may span batches."""
    anchors = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        anchors = np.concatenate([anchors, batch.column(0).to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch.column(1).to_numpy()])
        if len(anchors) and anchors[0] != anchors[-1]:
            cut = np.searchsorted(anchors, anchors[-1])
            yield _compare(anchors[:cut], fingerprints[:cut], max_distance)
            anchors, fingerprints = anchors[cut:], fingerprints[cut:]
    yield _compare(anchors, fingerprints, max_distance)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's ``fingerprint`` and group from ``doc_id`` and ``text``.

    Returns a row per input row: ``doc_id``, ``hash`` (of the text),
    ``fingerprint`` (bigint), ``component_id`` (the smallest ``doc_id`` of all
    documents reachable by links) and ``kept_hash`` (the text hash of the one
    document to keep). Null and empty texts have fingerprint 0 and are linked
    like others. Rows with a null ``doc_id`` take part; a group of only such
    rows has a null ``component_id``. Other columns are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError("the anchor code finds fingerprints that differ in at most 3 bits")
    rows = keyed(docs.select(F.col("doc_id").cast("bigint"), "text")).select("id", "hash", "doc.text")
    marked = map_arrow(rows, partial(_fingerprints, shingle_words=shingle_words),
                       "id bigint, hash bigint, fingerprint bigint").checkpoint()
    # Null ids sort after all others when the one to keep is chosen.
    first = F.min(F.struct((F.col("id") == F.lit(NO_ID)).alias("no_id"), "id", "hash")).alias("first")
    distinct = marked.groupBy("fingerprint").agg(first)
    spread = shuffle_partitions(docs.sparkSession)
    copies = map_arrow(distinct.select("fingerprint").repartition(spread, "fingerprint"), _anchors,
                       "anchor bigint, fingerprint bigint")
    links = map_arrow(copies.repartition("anchor").sortWithinPartitions("anchor"),
                      partial(_links, max_distance=max_distance), "a bigint, b bigint")
    member = distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    groups = member.join(member.groupBy("component").agg(F.min("first").alias("kept")), "component")
    return marked.join(groups.select("fingerprint", "kept"), "fingerprint").select(
        real_id("id").alias("doc_id"), "hash", "fingerprint", real_id("kept.id").alias("component_id"),
        F.col("kept.hash").alias("kept_hash"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``."""
    found = near_duplicates(docs, shingle_words, max_distance)
    kept = found.where("doc_id <=> component_id and hash = kept_hash").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "hash").distinct()
    return one_row_per_key(keyed(docs).join(kept, ["id", "hash"]))
