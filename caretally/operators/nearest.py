"""Nearest neighbours on a sphere through grid cells with growing rings.

Places are points on the unit sphere in space, so neither the date line nor the poles
need care.  Space is cut into cubes; everything within one cube's side of a place lies
in its cube or one of the 26 around it.  Each round looks there, settles the places
whose last wanted neighbour is that near, and doubles the side for the others.  Most
places meet a few candidates in one of the first rounds; none is compared with all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.sources.store import checkpoint_root

EARTH_RADIUS_KM = 6371.0
# Side of the first round's cells, and the side that covers the whole sphere.
FIRST_KM = 50.0
WHOLE = 2.0
# Rounding of cell borders and distances stays below this share of a side.
MARGIN = 1e-9


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance of two places given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = (F.pow(F.sin(half_lat), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(side: float, lon: Column, lat: Column) -> list[Column]:
    """The cube of a place, as three whole numbers."""
    lon, lat = F.radians(lon), F.radians(lat)
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(p / side) for p in point]


def nearest(seekers: DataFrame, places: DataFrame, groups: list[str], key: str, count: int,
            first_km: float = FIRST_KM) -> DataFrame:
    """The ``count`` places nearest to each seeker among those of the same ``groups``.

    Both tables have ``groups``, ``lon`` and ``lat`` (degrees, never null) and, once
    per group, ``key``; the places' other columns come along.  Returns one row per
    seeker and place: ``groups``, ``key``, ``rank`` (from 1; equal distances rank the
    smaller key first), ``to_<key>``, ``distance_km`` and the places' other columns.
    A seeker with fewer places in its group gets as many as there are.
    """
    checkpoint_root(seekers.sparkSession)
    extra = [c for c in places.columns if c not in (*groups, key, "lon", "lat")]
    waiting = seekers.select(*groups, key, "lon", "lat").checkpoint()
    places = places.select(*groups, F.col(key).alias("_to"), F.col("lon").alias("_lon"),
                           F.col("lat").alias("_lat"), *extra).checkpoint()
    by = [*groups, key]
    found, side = [], first_km / EARTH_RADIUS_KM
    while True:
        last = side >= WHOLE
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        x, y, z = _cell(side, F.col("lon"), F.col("lat"))
        around = waiting.withColumns({"_x": x, "_y": y, "_z": z})
        for axis in ("_x", "_y", "_z"):
            around = around.withColumn("_step", F.explode(steps)).withColumn(
                axis, F.col(axis) + F.col("_step")).drop("_step")
        x, y, z = _cell(side, F.col("_lon"), F.col("_lat"))
        met = (around.join(places.withColumns({"_x": x, "_y": y, "_z": z}),
                           [*groups, "_x", "_y", "_z"])
               .withColumn("distance_km", great_circle_km(*map(F.col, (
                   "lon", "lat", "_lon", "_lat")))))
        rank = F.row_number().over(Window.partitionBy(*by).orderBy("distance_km", "_to"))
        # The rank limit is applied in each task before rows move.
        best = met.withColumn("rank", rank).where(F.col("rank") <= count)
        # A chord of one side reaches this far along the surface.
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(side, WHOLE) / 2) * (1 - MARGIN)
        settled = F.lit(True) if last else F.max(F.when(
            F.col("rank") == count, F.col("distance_km"))).over(Window.partitionBy(*by)) <= reach
        best = (best.withColumn("_settled", F.coalesce(settled, F.lit(False)))
                .where("_settled").select(*by, "rank", F.col("_to").alias(f"to_{key}"),
                                          "distance_km", *extra).checkpoint())
        found.append(best)
        if last:
            break
        waiting = waiting.join(best.where("rank = 1").select(*by), by, "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        side *= 2
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
