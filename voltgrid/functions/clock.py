"""Time expressions. The session clock is UTC (see ``voltgrid.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business wall clock of the platform database, the calendar zone of the
# session feed, and the zone forecasts are shown in.
BUSINESS_ZONE = "Asia/Shanghai"
CALENDAR_ZONE = "America/New_York"
OUTPUT_ZONE = "Asia/Shanghai"


def wall_clock(instant: Column, zone: str) -> Column:
    """UTC instant -> local wall-clock TIMESTAMP_NTZ in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant.cast("timestamp_ntz"))


def instant_of(wall: Column, zone: str) -> Column:
    """Local wall-clock TIMESTAMP_NTZ in ``zone`` -> UTC instant."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), wall).cast("timestamp")


def ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
