"""Places near each other on the Earth, without comparing all with all."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.functions.sphere import EARTH_RADIUS_KM, great_circle_km, unit_vector

#: Cells of level 0 hold half the Earth's diameter and more; each further level halves their side, down to 12 m.
DEEPEST = 20
_PLACE = ["latitude", "longitude"]
_CELL = ["level", "x", "y", "z"]


def cube(side_km: float) -> Column:
    """The cube of ``side_km`` that holds the place at ``latitude`` and ``longitude``."""
    place = unit_vector(F.col("latitude"), F.col("longitude"))
    return F.struct(*[F.floor(c * (EARTH_RADIUS_KM / side_km)).alias(n) for n, c in zip("xyz", place)])


def places_within(places: DataFrame, id_col: str, radius_km: float) -> DataFrame:
    """Each two places of ``places`` at most ``radius_km`` apart: ``id_col`` and the greater id ``neighbour``.

    ``places`` has one row per ``id_col`` with ``latitude`` and ``longitude``, none of them null. Only places
    in the same or in touching cubes of that side are compared.
    """
    cells = places.select(id_col, *_PLACE, cube(radius_km).alias("cell"))
    around = F.array(*[
        F.struct(*[(F.col(f"cell.{n}") + d).alias(n) for n, d in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)
    ])
    others = cells.select(
        F.col(id_col).alias("neighbour"), *[F.col(c).alias(f"_{c}") for c in _PLACE], F.explode(around).alias("cell")
    )
    near = great_circle_km(*[F.col(c) for c in (*_PLACE, *[f"_{c}" for c in _PLACE])]) <= radius_km
    return cells.join(others, "cell").where((F.col(id_col) < F.col("neighbour")) & near).select(id_col, "neighbour")


def nearest_places(places: DataFrame, id_col: str, k: int) -> DataFrame:
    """The ``k`` nearest other places (all, if fewer) of each place in ``places``.

    ``places`` has one row per ``id_col`` with ``latitude`` and ``longitude``, none of them null.
    Returns ``id_col``, ``neighbour``, ``distance_km`` and ``rank`` (from 1). Distances are compared
    to the millimetre; the smaller id comes first at equal distance.

    Places lie in cubes of halving size. The smallest cube around a place that holds ``k + 1`` ids
    bounds how far its neighbours can be, so they lie in the cubes of twice that size around it.
    Of ids at the very same spot only the first ``k + 1`` can be anybody's neighbours.
    """
    at_spot = Window.partitionBy(*_PLACE).orderBy(id_col)
    able = places.select(id_col, *_PLACE, F.row_number().over(at_spot).alias("nth")).where(F.col("nth") <= k + 1)
    side = F.pow(F.lit(2.0), F.col("level") - 1)
    cells = able.select("*", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("level")).select(
        F.col(id_col).alias("neighbour"), "nth", *_PLACE, "level",
        *[F.floor((c + 1) * side).alias(n) for n, c in zip("xyz", unit_vector(F.col("latitude"), F.col("longitude")))],
    )
    full = cells.groupBy(*_CELL).count().where(F.col("count") > k).drop("count")
    spots = cells.where("nth = 1")
    depth = spots.join(full, _CELL, "left_semi").groupBy(*_PLACE).agg(F.max("level").alias("depth"))
    around = F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip("abc", step)]) for step in product((-1, 0, 1), repeat=3)])
    searched = (
        spots.join(depth, _PLACE, "left")
        .where(F.col("level") == F.greatest(F.coalesce("depth", F.lit(0)) - 1, F.lit(0)))
        .select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *_CELL, F.explode(around).alias("step"))
        .select("lat", "lon", "level", *[(F.col(n) + F.col(f"step.{d}")).alias(n) for n, d in zip("xyz", "abc")])
    )
    distance = F.round(great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 6)
    found = searched.join(cells, _CELL).select("lat", "lon", "neighbour", distance.alias("distance_km"))
    nearest = Window.partitionBy("lat", "lon").orderBy("distance_km", "neighbour")
    found = found.select("*", F.row_number().over(nearest).alias("nth")).where(F.col("nth") <= k + 1).drop("nth")
    found = found.withColumnsRenamed({"lat": "latitude", "lon": "longitude"})
    own = Window.partitionBy(id_col).orderBy("distance_km", "neighbour")
    return (
        places.select(id_col, *_PLACE)
        .join(found, _PLACE)
        .where(F.col(id_col) != F.col("neighbour"))
        .select(id_col, "neighbour", "distance_km", F.row_number().over(own).alias("rank"))
        .where(F.col("rank") <= k)
    )
