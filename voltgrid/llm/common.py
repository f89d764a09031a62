"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid.session import output_root, ship_package

# Stands for a null id in join keys; ids are never this low.
NO_ID = -(2**63)


def map_arrow(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run's table ``name`` in the folder that the whole cluster shares."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as a shared Parquet table and read back.

    Later reads don't repeat the work, survive lost executors, and know the
    table's size, so that Spark broadcasts it only if it is small.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """Columns ``id``, ``hash`` and ``doc`` (the whole row), which no column name can clash with.

    ``id`` and ``hash`` (of the text) identify a document where ids are null or
    repeat; rows that agree in both are copies.
    """
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("hash"),
                       F.struct("*").alias("doc"))


def real_id(column: str) -> Column:
    """The id as it was before ``keyed``."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """The documents of ``keyed`` rows; of copies, one stays."""
    order = Window.partitionBy("id", "hash").orderBy("id")
    return rows.withColumn("copy", F.row_number().over(order)).where("copy = 1").select("doc.*")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) from links ``a``, ``b`` of 64-bit integers.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then its smaller neighbours. Paths shrink to
    stars in a few rounds. Nodes without links are absent.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    seen = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(smallest, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other")))
        smallest = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(smallest, "node").where("other <> least").select("other", "least")
        edges = smaller.union(smallest).distinct().toDF("high", "low").checkpoint()
    return edges.toDF("node", "component")
