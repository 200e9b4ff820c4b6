"""The nearest place to each of many points on the globe, however far it is.

Places lie in cubes around the globe, each cut into smaller cubes.  A point
starts from the largest and goes down size by size.  At each size it keeps only
the cubes that may hold its nearest place: those no farther than the far end of
some other.  So a point meets few cubes and few places, and no pair is compared
that the cubes rule out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Edges of the cubes in radii of the globe: from all of it down to some 400 m.
EDGES = [2.0 / 8**n for n in range(6)]
AXES = ("x", "y", "z")
# Far above the rounding of coordinates, a few thousandths of a millimetre on the ground.
ROUNDING = 1e-12


def valid_place(lng: Column, lat: Column) -> Column:
    """Whether coordinates are a place: present, in range and not both zero, as devices without a fix report."""
    return F.coalesce(lng.between(-180, 180) & lat.between(-90, 90) & ~((lng == 0) & (lat == 0)), F.lit(False))


def distance_km(lng: Column, lat: Column, other_lng: Column, other_lat: Column) -> Column:
    """The great-circle distance of two places."""
    north, east = F.radians(other_lat - lat), F.radians(other_lng - lng)
    h = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _on_globe(places: DataFrame) -> DataFrame:
    lng, lat = F.radians("lng"), F.radians("lat")
    return places.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cube(edge: float) -> Column:
    return F.struct(*(F.floor(F.col(a) / edge).alias(a) for a in AXES))


def _squared(sides: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, (s * s for s in sides))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each of ``points`` (unique ``id``, ``lng``, ``lat``) the nearest of ``places`` (``place_id, lng, lat``).

    Returns ``id, place_id, distance_km``; of equally near places the smallest ``place_id``.  All coordinates must be valid.
    Without places there are no rows.  Both tables are read several times, so write them first if they are costly.
    """
    places = _on_globe(places.groupBy("lng", "lat").agg(F.min("place_id").alias("place_id")))
    corners = F.array(*(F.struct(*(F.lit(v).cast("long").alias(a) for a, v in zip(AXES, (n >> 2 & 1, n >> 1 & 1, n & 1)))) for n in range(8)))
    whole = F.transform(corners, lambda c: F.struct(*((c[a] - 1).alias(a) for a in AXES)))
    near = _on_globe(points).withColumn("cube", F.explode(whole))
    for outer, edge in zip(EDGES, EDGES[1:]):
        inner = places.select(_cube(outer).alias("cube"), _cube(edge).alias("inner")).distinct()
        near = near.join(inner, "cube").drop("cube").withColumnRenamed("inner", "cube")
        low = {a: F.col("cube")[a] * edge - F.col(a) for a in AXES}  # from the point to the lower side of the cube
        closest = F.sqrt(_squared([F.greatest(low[a], -low[a] - edge, F.lit(0.0)) for a in AXES]))
        farthest = F.sqrt(_squared([F.greatest(F.abs(low[a]), F.abs(low[a] + edge)) for a in AXES]))
        near = (near.withColumn("reach", F.min(farthest).over(Window.partitionBy("id")))
                .filter(closest <= F.col("reach") + ROUNDING).drop("reach"))
    found = near.join(places.select(_cube(EDGES[-1]).alias("cube"), "place_id", F.col("lng").alias("to_lng"), F.col("lat").alias("to_lat")), "cube")
    found = found.withColumn("distance_km", distance_km(F.col("lng"), F.col("lat"), F.col("to_lng"), F.col("to_lat")))
    return found.groupBy("id").agg(F.min(F.struct("distance_km", "place_id")).alias("n")).select("id", "n.place_id", "n.distance_km")
