"""The tree of first turns that conversations share, with what storing them once would save.

A conversation becomes a path: a short digest per turn. Equal paths are put
together before anything else, then all paths are sorted and split into ranges.
Each range builds its own tree as balanced parentheses. Only the nodes on the
first and last path of a range may also stand in its neighbours. They come out as
partial sums and are merged by key. All other nodes are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.llm.common import NO_ID, map_arrow, real_id, shuffle_partitions, stored
from voltgrid.llm.parentheses import Parentheses

DIGEST_BYTES = 16
# A task's tree closes at this many nodes, and the next one begins.
TREE_NODES = 200_000
# Ids of equal conversations that are joined before they are hashed in order.
ID_BLOCK = 4096
NOTHING_SHA256 = hashlib.sha256().hexdigest()

_PARTS = ("route bigint, key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved bigint, chars bigint, ends_sha256 string")
_ARROW = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind])
                    for name, kind in (part.split(" ") for part in _PARTS.split(", "))])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation, its turns' digests in a row (``path``) and the lengths of their texts (``chars``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    each = turns.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("id"), F.struct(
            F.coalesce(F.col("turn").cast("bigint"), F.lit(NO_ID)).alias("turn"),
            F.substring(F.sha2(whole.cast("binary"), 256), 1, 2 * DIGEST_BYTES).alias("digest"),
            F.char_length(text).cast("bigint").alias("chars")).alias("turn"))
    paths = each.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars"))
    ids = conversations.select(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("id")).distinct()
    return ids.join(paths, "id", "full").select("id", F.coalesce("path", F.unhex(F.lit(""))).alias("path"),
                                                F.coalesce("chars", F.array().cast("array<bigint>")).alias("chars"))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from rows sorted by key and block: members, the first id, and the hash of all ids."""
    kind = pa.schema([("first_id", pa.int64()), ("members", pa.int64()), ("ends_sha256", pa.string())])
    key = digest = first = members = None
    for batch in batches:
        done = []
        for own, low, count, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if own != key:
                if key is not None:
                    done.append((first, members, digest.hexdigest()))
                key, digest, first, members = own, hashlib.sha256(), low, 0
            digest.update((("," if members else "") + ids).encode())
            members += count
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 3, kind)], schema=kind)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((first, members, digest.hexdigest()), kind)], schema=kind)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once, with its smallest conversation, the number of them and the hash of their ids.

    Ids are joined in blocks first, so that the ordered pass over a path that very many
    conversations share reads few rows.
    """
    blocks = paths.groupBy(F.substring(F.sha2("path", 256), 1, 32).alias("key"), F.floor(F.col("id") / ID_BLOCK).alias("block")).agg(
        F.min("id").alias("low"), F.count("*").alias("members"),
        F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids"))
    ordered = blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "low", "members", "ids")
    ends = map_arrow(ordered, _hash_ends, "first_id bigint, members bigint, ends_sha256 string")
    return ends.join(paths.withColumnRenamed("id", "first_id"), "first_id").select(
        "path", "chars", "first_id", "members", "ends_sha256")


def _shared(digests: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The number of turns that each path shares with the one before it."""
    shared, going, depth = np.zeros(len(lengths), np.int64), np.arange(1, len(lengths)), 0
    while len(going):
        going = going[(lengths[going] > depth) & (lengths[going - 1] > depth)]
        going = going[(digests[begins[going] + depth] == digests[begins[going - 1] + depth]).all(axis=1)]
        shared[going] += 1
        depth += 1
    return shared


def _range_min(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The smallest of ``size`` values from ``first`` on, from tables of the smallest of 1, 2, 4 and more."""
    out, power, width = np.zeros(len(first), np.int64), np.frexp(size)[1] - 1, 1
    for level in range(int(power.max()) + 1):
        own = np.flatnonzero(power == level)
        out[own] = np.minimum(values[first[own]], values[first[own] + size[own] - width])
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return out


def _route(path: np.ndarray) -> list[bytes]:
    """A key for every node on a path, from the root: each hashes the one before it and the turn's digest."""
    keys = [bytes(DIGEST_BYTES)]
    for digest in path:
        keys.append(hashlib.blake2b(keys[-1] + digest.tobytes(), digest_size=DIGEST_BYTES).digest())
    return keys


def _tree(rows: pa.Table, route: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of sorted, distinct paths: complete ones, then partial sums of the first and last path."""
    paths = rows.column("path").to_pylist()
    lengths = np.array([len(path) // DIGEST_BYTES for path in paths])
    begins = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(paths), np.int64).reshape(-1, DIGEST_BYTES // 8)
    shared = _shared(digests, begins, lengths)
    new = lengths - shared
    # Each path closes what it doesn't share with the one before it, then opens its own nodes. The root is node 0.
    closing = np.concatenate([[0], lengths[:-1] - shared[1:], [lengths[-1] + 1]])
    counts = np.stack([closing, np.concatenate([new, [0]])], axis=1).ravel()
    opens = np.concatenate([[True], np.repeat(np.tile([False, True], len(closing)), counts)])
    tree, opening = Parentheses(opens), np.flatnonzero(opens)
    closed = tree.find_close(opening)
    size, node, total = (closed - opening + 1) // 2, np.arange(len(opening)), len(opening)

    inside = np.arange(new.sum()) - np.repeat(np.cumsum(new) - new, new) + np.repeat(shared, new)
    depth = np.concatenate([[0], inside + 1])
    lists = rows.column("chars").combine_chunks()
    chars = np.concatenate([[0], lists.flatten().to_numpy()[np.repeat(begins, new) + inside]]).astype(np.int64)
    # A node's parent is the last node before it that is one level up.
    by_level = np.lexsort([node, depth])
    parent = by_level[np.searchsorted((depth * total + node)[by_level], (depth - 1) * total + node) - 1]

    end = np.cumsum(new)
    members, first = np.zeros(total, np.int64), np.full(total, np.iinfo(np.int64).max)
    members[end], first[end] = rows.column("members").to_numpy(), rows.column("first_id").to_numpy()
    before = np.concatenate([[0], np.cumsum(members)])
    convs, conv = before[node + size] - before[node], _range_min(first, node, size)
    path_of = np.full(total, -1)
    path_of[end] = np.arange(len(end))
    hashes = rows.column("ends_sha256").combine_chunks().take(pa.array(path_of, mask=path_of < 0))

    on_first, on_last = node <= lengths[0], node + size == total
    edge = on_first | on_last
    saving = np.concatenate([[0], np.cumsum(np.where(edge, 0, (convs - 1) * chars))])
    saved, leaves = saving[node + size] - saving[node], tree.count_leaves(opening, closed)
    children = np.bincount(parent[1:], minlength=total)

    # Keys of the nodes on the first and last path, in the order of their number.
    last = digests[begins[-1]:]
    first_keys, last_keys = _route(digests[:lengths[0]]), _route(last)
    keys = dict(zip(np.flatnonzero(on_last).tolist(), last_keys)) | dict(enumerate(first_keys))
    edges = np.flatnonzero(edge)
    edge_keys = pa.array([keys[i] for i in edges.tolist()], pa.binary())

    inner = np.flatnonzero(~edge)
    top = edge[parent[inner]]
    if len(inner):
        yield _batch(len(inner), parent_key=edge_keys.take(pa.array(np.searchsorted(edges, parent[inner]), mask=~top)),
                     conv_id=conv[inner], depth=depth[inner], parent_conv_id=pa.array(conv[parent[inner]], mask=top),
                     n_convs=convs[inner], n_children=children[inner], n_leaves=leaves[inner], saved=saved[inner],
                     ends_sha256=hashes.take(pa.array(inner)))
    # What hangs on the edge nodes directly: complete children with all below them.
    hanging = {name: np.zeros(total, np.int64) for name in ("n_children", "n_leaves", "saved")}
    for name, values in (("n_children", np.ones(total, np.int64)), ("n_leaves", leaves), ("saved", saved)):
        np.add.at(hanging[name], parent[inner[top]], values[inner[top]])
    for number, (place, own_keys) in enumerate([(np.flatnonzero(on_first), first_keys), (np.flatnonzero(on_last), last_keys)]):
        # Nodes on both paths bring their sums with the first.
        again = on_first[place] & (number == 1)
        yield _batch(len(place), route=np.full(len(place), route + number), key=pa.array(own_keys, pa.binary()),
                     parent_key=pa.array([None, *own_keys[:-1]], pa.binary()), conv_id=pa.array(conv[place], mask=again),
                     depth=depth[place], n_convs=np.where(again, 0, convs[place]), chars=chars[place],
                     ends_sha256=hashes.take(pa.array(place)),
                     **{name: np.where(again, 0, values[place]) for name, values in hanging.items()})


def _batch(length: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if isinstance(columns.get(field.name), np.ndarray)
                                       else columns[field.name] if field.name in columns else pa.nulls(length, field.type)
                                       for field in _ARROW], schema=_ARROW)


def _trees(batches: Iterator[pa.RecordBatch], tree_nodes: int) -> Iterator[pa.RecordBatch]:
    waiting, nodes, route = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            waiting.append(part)
            nodes += len(part.column("chars").flatten())
            if nodes >= tree_nodes:
                yield from _tree(pa.Table.from_batches(waiting), route)
                waiting, nodes, route = [], 0, route + 2
    if sum(map(len, waiting)):
        yield from _tree(pa.Table.from_batches(waiting), route)


def _merge_edges(parts: DataFrame) -> DataFrame:
    """The nodes that several trees may share, with sums over their whole subtrees."""
    edges = parts.where("key is not null")
    nodes = edges.groupBy("key").agg(
        F.min("route").alias("route"), F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")])
    below = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = stored(nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).select(
        "key", "route", "parent_key", "conv_id", "depth", "ends_sha256", "n_convs", "n_children",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("int")).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "trie-edges")
    # Each node puts its own values on one of the paths through it. Summed from the end of each path and over all
    # paths through a node, they give the sums of its subtree.
    upward = Window.partitionBy("route").orderBy(F.col("depth").desc())
    own = edges.select("key", "route", "depth").join(nodes.select("key", "route", "n_leaves", "saved"), ["key", "route"], "left")
    sums = own.select("key", *[F.sum(F.coalesce(name, F.lit(0))).over(upward).alias(name) for name in ("n_leaves", "saved")]).groupBy(
        "key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    return nodes.drop("n_leaves", "saved", "route").join(sums, "key")


def prefix_trie(turns: DataFrame, conversations: DataFrame, tree_nodes: int = TREE_NODES) -> DataFrame:
    """A row per distinct sequence of first turns, from the root that all conversations share.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    names further ``conv_id`` that may have no turns. Returns ``conv_id`` (the
    smallest conversation that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters saved in the subtree if
    each node's last text is stored once) and ``ends_sha256`` (of the ascending,
    comma-joined ids of conversations that end there).

    Null roles and texts are empty ones, and null turns come first. Turns that
    repeat a number stay, in a fixed order. Rows without a ``conv_id`` form one
    conversation without an id. Empty tables give no rows. Other columns are ignored. A
    task holds 24 bytes for each turn of a conversation, never its texts.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    distinct = stored(distinct_paths(paths), "distinct-paths")
    ranges = distinct.repartitionByRange(shuffle_partitions(turns.sparkSession), "path").sortWithinPartitions("path")
    parts = stored(map_arrow(ranges, partial(_trees, tree_nodes=tree_nodes), _PARTS), "trie-parts")
    edges = stored(_merge_edges(parts), "trie-merged")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_id"))
    inner = parts.where("key is null and parent_key is null").select(columns)
    joined = parts.where("key is null and parent_key is not null").drop("parent_conv_id").unionByName(
        edges, allowMissingColumns=True).join(parents, "parent_key", "left").withColumnRenamed("parent_id", "parent_conv_id")
    return inner.union(joined.select(columns)).select(
        real_id("conv_id").alias("conv_id"), "depth", real_id("parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NOTHING_SHA256)).alias("ends_sha256"))
