"""Where and how long stations are crowded, from their hourly load series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.operators.sessions import HOURLY_SERIES_SQL

MEDIUM_LOAD, HIGH_LOAD = 0.4, 0.7


def congestion_episodes(hourly: DataFrame) -> DataFrame:
    """Unbroken runs of busy hours per station, with how bad each got.

    In a run, an hour's number less its rank among the station's busy hours stays
    the same, so that a plain aggregate gathers each run.
    """
    busy = hourly.where(F.col("station_load") >= MEDIUM_LOAD)
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("hour_start"))
    run = (F.unix_seconds("hour_start") / 3600).cast("bigint") - rank
    return busy.withColumn("run", run).groupBy("station_id", "run").agg(
        F.min("hour_start").alias("start_hour"), F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("station_load") >= HIGH_LOAD).alias("high_hours"),
        F.count_if(F.col("peak_occupied_count") >= F.col("total_pile_count")).alias("full_hours"),
        F.avg("station_load").alias("mean_load"), F.max("station_load").alias("peak_load"),
        F.sum("energy_kwh").alias("energy_kwh"), F.sum("session_starts").alias("session_starts")).drop("run")


# The same runs in SQL: a busy hour starts one unless the hour before was busy.
CONGESTION_EPISODES_SQL = f"""
WITH hourly AS ({HOURLY_SERIES_SQL}),
busy AS (SELECT *, LAG(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start) AS before FROM hourly WHERE station_load >= 0.4),
runs AS (SELECT *, SUM(CASE WHEN before = hour_start - INTERVAL 1 HOUR THEN 0 ELSE 1 END)
                   OVER (PARTITION BY station_id ORDER BY hour_start) AS run FROM busy)
SELECT station_id, MIN(hour_start) AS start_hour, COUNT(*) AS hours, COUNT(*) FILTER (WHERE station_load >= 0.7) AS high_hours,
       COUNT(*) FILTER (WHERE peak_occupied_count >= total_pile_count) AS full_hours, AVG(station_load) AS mean_load,
       MAX(station_load) AS peak_load, SUM(energy_kwh) AS energy_kwh, CAST(SUM(session_starts) AS BIGINT) AS session_starts
FROM runs GROUP BY station_id, run
"""
