"""Balanced shards of indivisible groups by Karmarkar-Karp differencing.

Equal texts stay together. A partial partition holds one sum per shard, at
first one group and zeros. The two with the largest spread (largest minus
smallest sum) are combined again and again: the largest sums of one meet the
smallest of the other. Tasks difference their own groups. What each leaves is
again a partial partition, so a last step combines one per task in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.llm.common import keyed, map_arrow, real_id, stored

# Groups differenced at a time in a task; it bounds the task's memory.
GROUPS_AT_ONCE = 50_000
# Rows of a shard are numbered in this many independent blocks.
SLOT_BLOCKS = 512


def difference(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combines the partial partitions in the rows of ``sums``.

    Returns ``place`` (row i's sum j goes to shard ``place[i, j]``) and the
    shards' totals.
    """
    count, shards = sums.shape
    order = np.argsort(sums, axis=1, kind="stable")
    # Each combination makes a new node; links lead from a node's sums to those of the node above.
    nodes = list(np.take_along_axis(sums, order, 1))
    above: list[tuple[int, np.ndarray] | None] = [None] * count
    heap = [(int(node[0] - node[-1]), i) for i, node in enumerate(nodes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = nodes[a] + nodes[b][::-1]
        ascending = np.argsort(total, kind="stable")
        rank = np.empty(shards, np.int16)
        rank[ascending] = np.arange(shards)
        above[a], above[b] = (len(nodes), rank), (len(nodes), rank[::-1])
        nodes[a] = nodes[b] = None
        total = total[ascending]
        heapq.heappush(heap, (int(total[0] - total[-1]), len(nodes)))
        nodes.append(total)
        above.append(None)
    final: list[np.ndarray] = [None] * len(nodes)
    final[-1] = np.arange(shards)
    for i in range(len(nodes) - 2, -1, -1):
        parent, rank = above[i]
        final[i] = final[parent][rank]
    place = np.empty((count, shards), np.int64)
    for i in range(count):
        place[i, order[i]] = final[i]
    return place, nodes[-1]


def _difference_groups(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Places each group in a shard of a partial partition of its own block of groups."""
    part = TaskContext.get().partitionId() << 32

    def block(groups: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        group, size = np.concatenate(groups), np.concatenate(sizes)
        sums = np.zeros((len(size), shards), np.int64)
        sums[:, 0] = size
        place = difference(sums)[0][:, 0]
        return pa.RecordBatch.from_arrays(
            [pa.array(group), pa.array(size), pa.array(np.full(len(size), part)), pa.array(place.astype(np.int32))],
            names=["hash", "size", "part", "place"])

    groups, sizes, count = [], [], 0
    for batch in batches:
        groups.append(batch.column(0).to_numpy())
        sizes.append(batch.column(1).to_numpy())
        count += len(batch)
        if count >= GROUPS_AT_ONCE:
            yield block(groups, sizes)
            groups, sizes, count, part = [], [], 0, part + 1
    if count:
        yield block(groups, sizes)


def _difference_parts(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Combines what the blocks left: where each place of each part goes."""
    part, place, size = (np.concatenate(column) for column in zip(
        *([c.to_numpy() for c in batch.columns] for batch in batches), *[[np.empty(0, np.int64)] * 3]))
    parts, row = np.unique(part, return_inverse=True)
    if not len(parts):
        return
    sums = np.zeros((len(parts), shards), np.int64)
    sums[row, place.astype(np.int64)] = size
    shard, _ = difference(sums)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(parts, shards)), pa.array(np.tile(np.arange(shards, dtype=np.int32), len(parts))),
         pa.array(shard.ravel().astype(np.int32))], names=["part", "place", "shard"])


def balance_shards(docs: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """Puts ``doc_id`` and ``text`` into ``shards`` shards of nearly equal bytes; equal texts share one.

    A row's ``size`` is its text's UTF-8 bytes plus ``row_bytes``. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (the row's place in
    its shard, from 0 without gaps). A null text counts as empty. Repeated rows
    each take a slot. An empty table gives no rows, and other columns are
    ignored.
    """
    text = F.coalesce("doc.text", F.lit(""))
    rows = keyed(docs.select(F.col("doc_id").cast("bigint"), "text")).select(
        "id", F.xxhash64(text).alias("hash"), (F.octet_length(text) + row_bytes).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("id", "hash"), F.lit(SLOT_BLOCKS)).alias("block"))
    rows = stored(rows, "shard-rows")
    groups = rows.groupBy("hash").agg(F.sum("size").alias("size"))
    placed = stored(map_arrow(groups, partial(_difference_groups, shards=shards),
                              "hash bigint, size bigint, part bigint, place int"), "shard-groups")
    # One row per block of groups and shard goes to the last step, however many documents there are.
    left = placed.groupBy("part", "place").agg(F.sum("size").alias("size"))
    shard = map_arrow(left.coalesce(1), partial(_difference_parts, shards=shards), "part bigint, place int, shard int")
    sharded = rows.join(placed.join(shard, ["part", "place"]).select("hash", "shard"), "hash")
    return _numbered(sharded).select(real_id("id").alias("doc_id"), "size", "text_crc32", "shard", "slot")


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``: rows are numbered in each block of a shard, after the rows of earlier blocks."""
    counts = rows.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "block").orderBy("id", "hash")
    return (rows.withColumn("place", F.row_number().over(within)).join(counts, ["shard", "block"])
            .withColumn("slot", F.col("place") - 1 + F.col("before")))
