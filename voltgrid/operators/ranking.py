"""Positions within a key that stay balanced when one key is hot.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends a whole key to one
task. Here the key is split by a coarse bucket that is monotone in the sort
order (a day, say): rows are numbered inside ``(key, bucket)`` and shifted by
the row counts of earlier buckets, which come from a small per-bucket
aggregate. The result is identical to the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_within(frame: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                    bucket_descending: bool, name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: the row's rank within ``keys`` by ``order``.

    ``bucket`` must be a function of the leading order column that sorts the
    same way (``bucket_descending`` says which way), so every row of an
    earlier bucket precedes every row of a later one.
    """
    keys = list(keys)
    tagged = frame.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").desc() if bucket_descending else F.col("_bucket").asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    # Null keys and buckets are groups like others, so the join must match them too.
    matched = {key: f"_of_{key}" for key in [*keys, "_bucket"]}
    offsets = counts.select(*[F.col(key).alias(other) for key, other in matched.items()], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (tagged.join(offsets, [F.col(key).eqNullSafe(F.col(other)) for key, other in matched.items()])
            .withColumn(name, (F.row_number().over(inner) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset", *matched.values()))


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Deals rows by ``keys`` over all shuffle partitions, for small inputs that the next step makes large.

    Spark puts small partitions into one task unless their number is given.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def top_per_group(frame: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group, ranked 1..k.

    The filter on ``row_number() <= k`` lets Spark insert a partial
    group limit before the shuffle, so at most ``k`` rows per group and input
    partition cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return frame.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int"))
