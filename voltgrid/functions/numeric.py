"""Numeric expressions: the two rounding rules and load levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forecast level thresholds on predicted load.
HIGH_LOAD = 0.7
MEDIUM_LOAD = 0.4


def round_half_even(value: Column, scale: int = 0) -> Column:
    """Banker's rounding (forecast outputs)."""
    return F.bround(value, scale)


def load_level(load: Column) -> Column:
    """HIGH at or above 0.7, MEDIUM at or above 0.4, else LOW."""
    return (F.when(load >= HIGH_LOAD, "HIGH").when(load >= MEDIUM_LOAD, "MEDIUM").otherwise("LOW"))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def attach_row(frame, one_row):
    """Attach the columns of a one-row frame (a scalar aggregate) to every row of ``frame``.

    An equi-join on a constant key; the one-row side is broadcast.
    """
    from pyspark.sql.functions import broadcast, lit

    return frame.withColumn("_one", lit(1)).join(broadcast(one_row.withColumn("_one", lit(1))), "_one").drop("_one")
