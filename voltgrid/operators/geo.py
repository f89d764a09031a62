"""Nearest stations, recommendations and route decoding.

Nearest-neighbour search never pairs every origin with every station. Points
lie on the unit sphere, in cubic cells of edges that double from level to level,
so neither the date line nor a pole is an edge of the map. An origin takes the
finest level at which its own cell holds k candidates. Those are nearer than two
edges, so the cells of the next level around the origin hold its k nearest. That
is 27 cells for each origin, in a dense town and far from everything alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.geo import haversine_km, rounded_km, valid_coordinates
from voltgrid.operators.ranking import spread, top_per_group

NEARBY_K = 20
CANDIDATE_K = 50
RECOMMEND_K = 5

# The finest cells have an edge of 2^-15 earth radii (194 m). Much finer ones could miss ties of rounded distances.
FINEST = 15
# At the last level an edge is two radii long, and the cells around any origin cover the globe.
LAST_LEVEL = FINEST + 1
CELL = ["level", "x", "y", "z"]


def _in_cells(points: DataFrame, level: Column) -> DataFrame:
    """Adds the ``level`` and the cell ``x, y, z`` of each ``lat, lon`` at that level."""
    lat, lon = F.radians("lat"), F.radians("lon")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    fine = points.select("*", level.alias("level"), *[F.floor(v * 2**FINEST).cast("int").alias(f"_{n}") for n, v in place.items()])
    return fine.select(*points.columns, "level", *[F.expr(f"shiftright(_{n}, level)").alias(n) for n in place])


def near_pairs(origins: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Places of ``origins`` (``olat, olon``) with the candidates around them, the ``k`` nearest among these."""
    every_level = F.explode(F.sequence(F.lit(0), F.lit(LAST_LEVEL)))
    # An origin's k nearest among stations at one point are the k lowest ids there.
    stations = top_per_group(candidates, ["lat", "lon"], [F.col("station_id").asc()], k, name="_r").drop("_r")
    stations = _in_cells(stations, every_level)
    filled = stations.groupBy(*CELL).count().where(F.col("count") >= k).select(*CELL)
    places = origins.select("lat", "lon").distinct()
    finest = _in_cells(places, every_level).join(filled, CELL).groupBy("lat", "lon").agg(F.min("level").alias("own"))
    around = _in_cells(places.join(finest, ["lat", "lon"], "left"),
                       F.least(F.coalesce("own", F.lit(LAST_LEVEL)) + 1, F.lit(LAST_LEVEL)))
    around = around.select(F.col("lat").alias("olat"), F.col("lon").alias("olon"), *CELL)
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    # Few places and stations make many pairs.
    return spread(around, *CELL).join(stations, CELL).select("olat", "olon", "station_id", rounded_km(
        haversine_km(F.col("olat"), F.col("olon"), F.col("lat"), F.col("lon"))).alias("distance_km"))


def k_nearest(origins: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each origin (``origin_id, lat, lon``) the ``k`` candidates (``station_id, lat, lon``)
    with the smallest rounded distance, ties by station id; columns ``origin_id, rank, station_id, distance_km``."""
    best = top_per_group(near_pairs(origins, candidates, k), ["olat", "olon"],
                         [F.col("distance_km").asc(), F.col("station_id").asc()], k)
    return origins.join(best.withColumnsRenamed({"olat": "lat", "olon": "lon"}), ["lat", "lon"]).select(
        "origin_id", "rank", "station_id", "distance_km")


def normal_points(availability: DataFrame) -> DataFrame:
    """NORMAL stations with valid coordinates, as search points."""
    return availability.where(valid_coordinates(F.col("longitude"), F.col("latitude"))).select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def nearby_stations(availability: DataFrame, k: int = NEARBY_K) -> DataFrame:
    """For every NORMAL station as origin, the ``k`` nearest NORMAL stations (itself at 0.00 km)."""
    points = normal_points(availability)
    origins = points.withColumnRenamed("station_id", "origin_id")
    near = k_nearest(origins, points, k)
    return near.join(availability.select("station_id", "available_pile_count"), "station_id").select(
        "origin_id", "rank", "station_id", "distance_km", "available_pile_count")


def nearby_for_origins(origins: DataFrame, availability: DataFrame, k: int = NEARBY_K, district: str | None = None,
                       favorites: DataFrame | None = None) -> DataFrame:
    """The ``k`` (1-50) nearest NORMAL stations for arbitrary origins.

    ``origins`` has ``origin_id, latitude, longitude`` and optionally
    ``user_id``; origins with invalid coordinates get no rows. With
    ``district`` only that district's stations are candidates; with
    ``favorites`` (``user_id, station_id``) each row says whether the origin's
    user holds the station as a favourite.
    """
    if not 1 <= k <= CANDIDATE_K:
        raise ValueError("k must be within 1..50")
    stations = availability if district is None else availability.where(F.col("district") == district)
    valid = origins.where(valid_coordinates(F.col("longitude"), F.col("latitude")))
    near = k_nearest(valid.select("origin_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
                     normal_points(stations), k)
    out = near.join(stations.select("station_id", "available_pile_count"), "station_id")
    if favorites is not None and "user_id" in origins.columns:
        flags = valid.select("origin_id", "user_id").join(favorites.select("user_id", "station_id"), "user_id").select(
            "origin_id", "station_id", F.lit(True).alias("_fav"))
        out = out.join(flags, ["origin_id", "station_id"], "left").withColumn(
            "favorite", F.coalesce(F.col("_fav"), F.lit(False))).drop("_fav")
    return out


def recommend_stations(availability: DataFrame, latest_1h: DataFrame, k: int = RECOMMEND_K,
                       candidates: int = CANDIDATE_K) -> DataFrame:
    """Among the 50 nearest, stations with a free pile now and in the 1-hour forecast, least loaded first."""
    near = nearby_stations(availability, candidates)
    forecast = latest_1h.select("station_id", "predicted_load", "predicted_available_count")
    keep = near.where(F.col("available_pile_count") > 0).join(forecast, "station_id").where(
        F.col("predicted_available_count") > 0)
    ranked = top_per_group(keep.drop("rank"), ["origin_id"], [
        F.col("predicted_load").asc(), F.col("distance_km").asc(), F.col("predicted_available_count").desc(),
        F.col("station_id").asc()], k)
    return ranked.select("origin_id", "rank", "station_id", "distance_km", "predicted_load",
                         "predicted_available_count", "available_pile_count")


def station_feed(nearby: DataFrame, recommended: DataFrame) -> DataFrame:
    """Nearby list with recommended stations flagged; origins without nearby rows get the recommendations."""
    flags = recommended.select("origin_id", "station_id", F.lit(True).alias("_rec"))
    listed = nearby.join(flags, ["origin_id", "station_id"], "left").select(
        "origin_id", "rank", "station_id", "distance_km", F.coalesce(F.col("_rec"), F.lit(False)).alias("recommended"))
    only_rec = recommended.join(nearby.select("origin_id").distinct(), "origin_id", "left_anti").select(
        "origin_id", "rank", "station_id", "distance_km", F.lit(True).alias("recommended"))
    return listed.unionByName(only_rec)


# Route decoding ---------------------------------------------------------------

MAX_ROUTE_POINTS = 4096
COORD_SCALE = 1_000_000


_RESPONSE = "status INT, result STRUCT<routes: ARRAY<STRUCT<distance: DOUBLE, duration: DOUBLE, polyline: ARRAY<DOUBLE>>>>"


def decode_routes(responses: DataFrame) -> DataFrame:
    """Decode stored route-planning responses into ordered points.

    ``response`` is JSON text with ``status`` and ``result.routes``, whose
    ``polyline`` is ``[lat0, lng0, dlat1, dlng1, ...]`` with steps in 1e-6
    degrees. Returns a row per point: ``route_id``, ``alternative`` (0 is the route
    recommended), ``point_index``, ``latitude``, ``longitude``. What can't be decoded
    has one row with null coordinates and a ``reason``: no answer, broken JSON,
    an error status, no route, a value that is no number, an odd or too short
    list, more than 4,096 points, or a place off the map. Repeated rows are
    decoded each time they stand.
    """
    parsed = responses.select("route_id", F.monotonically_increasing_id().alias("row"), "response",
                              F.from_json("response", _RESPONSE).alias("r"))
    routes = parsed.select("route_id", "row", F.col("response").isNull().alias("unanswered"), "r.status",
                           F.posexplode_outer("r.result.routes").alias("alternative", "route"))
    line, n = F.col("route.polyline"), F.size("route.polyline")
    reason = (F.when(F.col("unanswered"), "no_answer").when(F.col("status").isNull(), "json")
              .when(F.col("status") != 0, "status").when(F.col("alternative").isNull(), "no_route")
              .when(line.isNull() | F.exists(line, lambda x: x.isNull()), "number")
              .when((n < 2) | (n % 2 == 1), "length").when(n > 2 * MAX_ROUTE_POINTS, "too_many"))
    # The first point is in degrees, all further ones are steps in millionths.
    steps = F.transform(F.sequence(F.lit(0), F.greatest(F.floor(n / 2).cast("int") - 1, F.lit(0))), lambda i: F.struct(*[
        F.when(i == 0, F.round(F.get(line, i * 2 + k) * COORD_SCALE)).otherwise(F.get(line, i * 2 + k)).alias(name)
        for k, name in enumerate(("lat", "lng"))]))
    points = routes.withColumn("reason", reason).select(
        "route_id", "row", "alternative", "reason", F.posexplode_outer(F.when(F.col("reason").isNull(), steps)).alias(
            "point_index", "step"))
    route = Window.partitionBy("row", "alternative")
    so_far = route.orderBy("point_index").rowsBetween(Window.unboundedPreceding, 0)
    placed = points.withColumns({"latitude": F.sum("step.lat").over(so_far) / COORD_SCALE,
                                 "longitude": F.sum("step.lng").over(so_far) / COORD_SCALE})
    off_map = F.max(F.col("reason").isNull() & ~F.coalesce(valid_coordinates(F.col("longitude"), F.col("latitude")),
                                                           F.lit(False)))
    checked = placed.withColumn("off_map", off_map.over(route)).where("not off_map or point_index = 0")
    kept = lambda name: F.when(~F.col("off_map"), F.col(name)).alias(name)
    return checked.select("route_id", "alternative", kept("point_index"), kept("latitude"), kept("longitude"),
                          F.when(F.col("off_map"), "coordinates").otherwise(F.col("reason")).alias("reason"))


# The 20 nearest NORMAL stations per NORMAL origin, stated as a scan of every pair (DuckDB). The Spark job
# above never forms all pairs; this statement is only for checking it on small tables.
NEARBY_STATIONS_SQL = r"""
WITH a AS (SELECT s.id AS station_id, s.latitude AS lat, s.longitude AS lon,
                  CAST(COUNT(p.id) FILTER (WHERE p.status = 'AVAILABLE') AS BIGINT) AS available_pile_count
           FROM charge_station s LEFT JOIN charge_pile p ON p.station_id = s.id
           WHERE s.status = 'NORMAL' AND s.longitude BETWEEN -180 AND 180 AND s.latitude BETWEEN -90 AND 90
           GROUP BY s.id, s.latitude, s.longitude),
d AS (SELECT o.station_id AS origin_id, c.station_id, c.available_pile_count,
             floor(6371.0088 * (2.0 * atan2(sqrt(h), sqrt(1.0 - h))) * 100.0 + 0.5) / 100.0 AS distance_km
      FROM a o, a c,
           LATERAL (SELECT sin(radians(c.lat - o.lat) / 2.0) * sin(radians(c.lat - o.lat) / 2.0)
                         + cos(radians(o.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - o.lon) / 2.0) * sin(radians(c.lon - o.lon) / 2.0) AS h)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY origin_id ORDER BY distance_km, station_id) AS rank FROM d)
SELECT origin_id, CAST(rank AS INTEGER) AS rank, station_id, distance_km, available_pile_count FROM r WHERE rank <= 20
"""
