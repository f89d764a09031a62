"""Station search jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.operators import catalog, geo
from voltgrid.operators import predictions as preds
from voltgrid.plans.predictions import imported_predictions
from voltgrid.sources.tables import read_table


def _availability(spark: SparkSession, root: str) -> DataFrame:
    return catalog.station_availability(read_table(spark, root, "charge_station"), read_table(spark, root, "charge_pile"))


def _latest_1h(spark: SparkSession, root: str) -> DataFrame:
    return preds.latest_predictions(imported_predictions(spark, root)).where(F.col("horizon") == "1h")


def nearby_stations(spark: SparkSession, root: str) -> DataFrame:
    return geo.nearby_stations(_availability(spark, root))


def recommend_stations(spark: SparkSession, root: str) -> DataFrame:
    return geo.recommend_stations(_availability(spark, root), _latest_1h(spark, root))


def station_feed(spark: SparkSession, root: str) -> DataFrame:
    availability = _availability(spark, root)
    nearby = geo.nearby_stations(availability)
    return geo.station_feed(nearby.drop("available_pile_count"),
                            geo.recommend_stations(availability, _latest_1h(spark, root)))


def decode_routes(spark: SparkSession, root: str) -> DataFrame:
    """The points of every stored answer of the route-planning service."""
    return geo.decode_routes(read_table(spark, root, "route_response"))
