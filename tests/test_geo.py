"""Nearest-station search against a brute-force scan of every pair (test only)."""

import json
import math

from pyspark.sql import functions as F

from voltgrid.operators import geo
from voltgrid.plans import geo as plans


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return math.floor(6371.0088 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) * 100 + 0.5) / 100


def test_nearby_matches_brute_force(spark, medium):
    stations = plans._availability(spark, medium).collect()
    got = {}
    for r in plans.nearby_stations(spark, medium).collect():
        got.setdefault(r.origin_id, []).append((r.rank, r.station_id, r.distance_km))
    for o in stations:
        ranked = sorted(((_haversine(o.latitude, o.longitude, s.latitude, s.longitude), s.station_id)
                         for s in stations), key=lambda x: (x[0], x[1]))[:20]
        assert [(i + 1, sid, d) for i, (d, sid) in enumerate(ranked)] == sorted(got[o.station_id])


def test_grid_search_with_dense_points(spark):
    import random

    random.seed(7)
    # Made-up coordinates: a dense cluster, repeated points and a far outlier.
    rows = [(i, 31.9 + random.random() * 0.05, 118.7 + random.random() * 0.05) for i in range(1, 120)]
    rows += [(200 + i, 31.95, 118.75) for i in range(5)] + [(999, 40.0, 116.4)]
    # Neighbours across the date line and around a pole.
    rows += [(300, 10.0, 179.95), (301, 10.0, -179.95), (302, 10.0, 179.0), (303, 10.1, 180.0), (304, 10.1, -180.0)]
    rows += [(400 + i, 89.9, 60.0 * i - 180.0) for i in range(6)] + [(410, -90.0, 0.0)]
    points = spark.createDataFrame(rows, "station_id BIGINT, lat DOUBLE, lon DOUBLE")
    got = {}
    for r in geo.k_nearest(points.withColumnRenamed("station_id", "origin_id"), points, 7).collect():
        got.setdefault(r.origin_id, []).append((r.rank, r.station_id, r.distance_km))
    for oid, olat, olon in rows:
        ranked = sorted(((_haversine(olat, olon, lat, lon), sid) for sid, lat, lon in rows))[:7]
        assert [(i + 1, sid, d) for i, (d, sid) in enumerate(ranked)] == sorted(got[oid])


def test_pairs_spread_over_tasks(spark):
    # Made-up stations in one town: few rows, but many pairs.
    points = spark.createDataFrame([(i, 31.9 + i % 20 / 400, 118.7 + i // 20 / 400) for i in range(400)],
                                   "station_id BIGINT, lat DOUBLE, lon DOUBLE")
    pairs = geo.near_pairs(points, points, 5).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(pairs) > 1
    assert max(r["count"] for r in pairs) < 0.7 * sum(r["count"] for r in pairs)


def test_decode_routes(spark):
    # Made-up answers of a route service, good and broken.
    def answer(*lines, status=0):
        return json.dumps({"status": status, "result": {"routes": [{"distance": 5, "duration": 1, "polyline": line} for line in lines]}})

    rows = [(1, answer([48.1, 11.5, 250, -500, -50, 100])), (2, answer([10.0, 20.0], [10.5, 20.5, 1, 1])), (3, None),
            (4, answer(status=9)), (5, answer()), (6, answer([1.0, 2.0, 3])), (7, answer([1.0, "2", 3, 4])),
            (8, answer([89.5, 2.0, 900000, 4, -900000, 4])), (9, answer([1.0, 2.0])[:40]), (10, answer([0.0, 0.0] + [1] * 8192)),
            (11, answer([1.0, None])), (2, answer([10.0, 20.0]))]
    got = geo.decode_routes(spark.createDataFrame(rows, "route_id BIGINT, response STRING")).collect()
    points = sorted((r.route_id, r.alternative, r.point_index, round(r.latitude, 6), round(r.longitude, 6))
                    for r in got if r.reason is None)
    assert points == [(1, 0, 0, 48.1, 11.5), (1, 0, 1, 48.10025, 11.4995), (1, 0, 2, 48.1002, 11.4996), (2, 0, 0, 10.0, 20.0),
                      (2, 0, 0, 10.0, 20.0), (2, 1, 0, 10.5, 20.5), (2, 1, 1, 10.500001, 20.500001)]
    assert sorted((r.route_id, r.reason) for r in got if r.reason) == [
        (3, "no_answer"), (4, "status"), (5, "no_route"), (6, "length"), (7, "number"), (8, "coordinates"), (9, "json"),
        (10, "too_many"), (11, "number")]
    assert all(r.latitude is None and r.point_index is None for r in got if r.reason)


def test_nearby_for_user_positions(spark, medium):
    from voltgrid.operators import catalog
    from voltgrid.sources.tables import read_table

    availability = catalog.station_availability(read_table(spark, medium, "charge_station"),
                                                read_table(spark, medium, "charge_pile"))
    stations = availability.collect()
    # Made-up user positions: one near the first station, one off the map.
    origins = spark.createDataFrame([(1, 7, stations[0].latitude + 0.01, stations[0].longitude),
                                     (2, 8, 95.0, 0.0)], "origin_id BIGINT, user_id BIGINT, latitude DOUBLE, longitude DOUBLE")
    favs = spark.createDataFrame([(7, stations[0].station_id)], "user_id BIGINT, station_id BIGINT")
    rows = sorted(geo.nearby_for_origins(origins, availability, 3, favorites=favs).collect(), key=lambda r: r.rank)
    assert {r.origin_id for r in rows} == {1}
    assert rows[0].station_id == stations[0].station_id and rows[0].favorite
    want = sorted((_haversine(stations[0].latitude + 0.01, stations[0].longitude, s.latitude, s.longitude), s.station_id)
                  for s in stations)[:3]
    assert [(r.distance_km, r.station_id) for r in rows] == want


def test_order_page(spark, medium):
    from voltgrid.operators import catalog
    from voltgrid.sources.tables import read_table

    details = catalog.order_details(read_table(spark, medium, "charging_order"), read_table(spark, medium, "charge_station"),
                                    read_table(spark, medium, "charge_pile"))
    rows, total = catalog.order_page(details, 1, 1, user_id=1)
    allrows = details.where("user_id = 1").orderBy("created_at", "order_id").collect()
    assert total.collect()[0][0] == len(allrows)
    assert rows.collect()[0].order_id == allrows[-1].order_id
