"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction put together from one random unit vector for each block
of coordinates. A vector is listed under every direction whose dot product with
it exceeds the cap. The product structure lists them without trying all
directions. Two close vectors very likely share a filter, so vectors are
compared per filter, by cosine in double precision.

Links are counted at the first filter that both vectors share. A filter passes on
counts and a spanning forest, never all pairs. Crowded filters are split into
blocks of bounded size that are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltgrid.llm.common import connected_components, map_arrow, shuffle_partitions, stored
from voltgrid.llm.links import join_labels

# Directions of one code: DIRECTIONS to the power BLOCKS, fewer if a block has under five coordinates. Several independent codes serve every vector alike.
CODES, BLOCKS, DIRECTIONS = 8, 2, 256
# The cap is set so that all but MISSED of random pairs with a cosine of CLOSE share a filter, tried on TRIALS pairs.
CLOSE, MISSED, TRIALS = 0.955, 0.002, 600
# Vectors of a filter that are compared at a time.
CROWD = 1024
VECTORS_AT_ONCE = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=64)
def _code(dimensions: int, code: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation and each block's directions, the same in every task."""
    random = np.random.default_rng([dimensions, code])
    rotation, _ = np.linalg.qr(random.normal(size=(dimensions, dimensions)))
    sizes = [len(part) for part in np.array_split(np.arange(dimensions), BLOCKS)]
    counts = [min(DIRECTIONS, 4**size // 2) for size in sizes]
    return rotation, [np.array([[1.0], [-1.0]]) / np.sqrt(BLOCKS) if size == 1 else
                      _unit(random.normal(size=(count, size))) / np.sqrt(BLOCKS) if size else np.zeros((1, 0))
                      for size, count in zip(sizes, counts)]


@lru_cache(maxsize=64)
def filter_cap(dimensions: int) -> float:
    """The dot product with a direction above which a vector of so many coordinates is listed there."""
    random = np.random.default_rng(dimensions)
    one = _unit(random.normal(size=(TRIALS, dimensions)))
    other = random.normal(size=(TRIALS, dimensions))
    other -= (other * one).sum(axis=1, keepdims=True) * one
    if dimensions > 1:
        other = CLOSE * one + np.sqrt(1 - CLOSE**2) * _unit(other)
    else:
        other = one
    shared = np.full(TRIALS, -1.0)
    for code in range(CODES):
        scores = [_scores(vectors, code) for vectors in (one, other)]
        for pair in range(TRIALS):
            sums = [np.add.outer(first[pair], second[pair]) for first, second in scores]
            shared[pair] = max(shared[pair], np.minimum(*sums).max())
    return float(np.quantile(shared, MISSED))


def _scores(vectors: np.ndarray, code: int) -> list[np.ndarray]:
    """Each block's dot products with its directions."""
    rotation, directions = _code(vectors.shape[1], code)
    parts = np.split(vectors @ rotation, np.cumsum([d.shape[1] for d in directions])[:-1], axis=1)
    return [part @ d.T for part, d in zip(parts, directions)]


def list_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """The filters of all codes that each unit vector exceeds, in ascending order."""
    return [np.concatenate(own) for own in zip(*[_list_filters(vectors, code) for code in range(CODES)])]


def _list_filters(vectors: np.ndarray, code: int) -> list[np.ndarray]:
    scores = _scores(vectors, code)
    row, number, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    cap = filter_cap(vectors.shape[1])
    best_left = sum(score.max(axis=1) for score in scores)
    for score in scores:
        # Drop what the best continuation can't lift over the cap.
        best_left = best_left - score.max(axis=1)
        sums = total[:, None] + score[row]
        at, choice = np.nonzero(sums + best_left[row][:, None] >= cap)
        row, number, total = row[at], number[at] * DIRECTIONS + choice, sums[at, choice]
    number += code * DIRECTIONS**BLOCKS
    return np.split(number, np.searchsorted(row, np.arange(1, len(vectors))))


def _filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's filters; vectors of different length never meet."""
    for batch in batches:
        for first in range(0, len(batch), VECTORS_AT_ONCE):
            part = batch.slice(first, VECTORS_AT_ONCE)
            lists = part.column(2)
            lengths = lists.value_lengths().to_numpy()
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            begins = np.cumsum(lengths) - lengths
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                vectors = _unit(values[begins[own][:, None] + np.arange(size)])
                filters = [number + int(size) * CODES * DIRECTIONS**BLOCKS for number in list_filters(vectors)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(own)), part.column(1).take(pa.array(own)),
                     pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(filters, pa.list_(pa.int64()))],
                    names=["id", "copies", "vector", "filters"])


def _shared_before(filters: list[np.ndarray], current: int) -> np.ndarray:
    """Whether two rows share a filter lower than the current one."""
    lower = [f[f < current] for f in filters]
    known, place = np.unique(np.concatenate(lower), return_inverse=True)
    row = np.repeat(np.arange(len(filters)), [len(f) for f in lower])
    shared = np.zeros((len(filters), len(filters)), bool)
    for first in range(0, len(known), 1024):
        some = (place >= first) & (place < first + 1024)
        member = np.zeros((len(filters), 1024), np.float32)
        member[row[some], place[some] - first] = 1
        shared |= member @ member.T > 0
    return shared


def _compare(run: dict[str, list], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, new links and each one's smallest linked id among a filter's vectors."""
    ids, copies = np.array(run["id"]), np.array(run["copies"])
    vectors = np.frombuffer(b"".join(run["vector"]), np.float64).reshape(len(ids), -1)
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    side = np.array(run["side"])
    if run["low"][0] != run["high"][0]:
        linked &= side[:, None] != side[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return ids[:0], copies[:0], ids[:0]
    order = some[np.argsort(ids[some])]
    linked = linked[np.ix_(order, order)]
    label = join_labels(np.arange(len(order)), *np.nonzero(np.triu(linked)))
    new = linked & ~_shared_before([np.asarray(run["filters"][i]) for i in order], run["filter"][0])
    return ids[order], new @ copies[order], ids[order][label]


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compares rows sorted by filter and pair of blocks; such a run may span batches."""
    rest = None
    keys = ["filter", "low", "high"]

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        marks = np.stack([table.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), table.num_rows]
        found = [_compare(table.slice(a, b - a).to_pydict(), threshold) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)],
                                             names=["id", "links", "label"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        marks = np.stack([table.column(k).to_numpy() for k in keys])
        last = int(np.argmax((marks == marks[:, -1:]).all(axis=0))) if table.num_rows else 0
        yield from compared(table.slice(0, last)) if last else ()
        rest = table.slice(last)
    yield from compared(rest) if rest is not None and rest.num_rows else ()


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links ``vec_id`` rows whose ``embedding`` has a cosine of ``threshold`` or more.

    Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept``
    (whether it is that one). A few links near the threshold may be missed, none
    is made up. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing. Equal vectors are compared once and counted
    each. Vectors of different length never link. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    good, bad = rows.where(usable), rows.where(~usable)
    distinct = good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    listed = map_arrow(distinct.where("id is not null").select("id", "copies", "embedding").repartition(
        shuffle_partitions(vectors.sparkSession), "id"), _filtered,
        "id bigint, copies bigint, vector binary, filters array<bigint>")
    listed = stored(listed, "vector-filters")
    places = listed.select("*", F.explode("filters").alias("filter"))
    crowds = places.groupBy("filter").count().where(F.col("count") > CROWD).select(
        "filter", F.ceil(F.col("count") / CROWD).cast("int").alias("blocks"))
    split = places.join(crowds, "filter", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = split.select("filter", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                         "side", "id", "copies", "vector", "filters")
    found = stored(map_arrow(pairs.repartition("filter", "low", "high").sortWithinPartitions("filter", "low", "high"),
                             partial(_links, threshold=threshold), "id bigint, links bigint, label bigint"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    groups = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left"))
    linked = good.join(groups, "embedding").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    alone = bad.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
