"""Nearest neighbours on the globe, by cells that grow until each place has found its own.

Places are points on the unit sphere in three dimensions, where a cell's neighbours are
the same everywhere, at the poles and across the date line too.  A place is compared
with the targets of all cells within half a cell's width.  If one lies that near, no
target outside these cells can be nearer, and the place is settled.  The others are
taken up again with cells four times as wide.  The first cells are so small that even
in a large city they hold few schools: wider ones are only searched around places with
nothing near.  Schools with the same coordinates are one place, so a position that many
share is searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.workspace import materialize

EARTH_KM = 6371.0
FIRST_REACH_KM = 0.125
GROWTH = 4


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The distance on a sphere between two points given in degrees."""
    half = lambda a, b: F.sin((F.radians(a) - F.radians(b)) / 2)
    h = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(at: Column, reach: float) -> list[Column]:
    """The cell of a point, as whole numbers; cells are twice as wide as ``reach``."""
    return [F.floor(at[axis] / (2 * reach)) for axis in ("x", "y", "z")]


def _cells(at: Column, reach: float) -> list[Column]:
    """Along each axis, the cells within ``reach`` of a point."""
    cell = lambda axis, step: F.floor((at[axis] + step) / (2 * reach))
    return [F.sequence(cell(axis, -reach), cell(axis, reach)) for axis in ("x", "y", "z")]


def _pairs(places: DataFrame, targets: DataFrame, reach: float) -> DataFrame:
    """Each place with every target of the cells within ``reach``, and their distance."""
    x, y, z = _cells(F.col("at"), reach)
    around = places.select("group", "lat", "lon", F.explode(x).alias("x"), y.alias("ys"), z.alias("zs"))
    around = around.select("group", "lat", "lon", "x", F.explode("ys").alias("y"), "zs")
    around = around.select("group", "lat", "lon", "x", "y", F.explode("zs").alias("z"))
    cells = targets.select("group", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), "id", *(
        c.alias(axis) for c, axis in zip(_cell(F.col("at"), reach), "xyz", strict=True)
    ))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("t_lat"), F.col("t_lon"))
    return around.join(cells, ["group", "x", "y", "z"]).select("group", "lat", "lon", F.struct(distance.alias("km"), "id").alias("best"))


def nearest(places: DataFrame, targets: DataFrame) -> DataFrame:
    """``group, lat, lon, target, distance_km`` for each distinct place whose group has a target.

    ``places`` holds ``group, lat, lon`` and ``targets`` also ``id``.  The least id counts
    among targets at equal distance.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    point = F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    unique = targets.groupBy("group", "lat", "lon").agg(F.min("id").alias("id")).withColumn("at", point)
    unique = materialize(unique, "nearest")
    rest = places.select("group", "lat", "lon").distinct().join(unique.select("group").distinct(), "group", "left_semi")
    rest, reach, found = materialize(rest.withColumn("at", point), "nearest"), FIRST_REACH_KM / EARTH_KM, None
    while not rest.isEmpty():
        pairs = _pairs(rest, unique, reach)
        best = pairs.groupBy("group", "lat", "lon").agg(F.min("best").alias("best"))
        # A straight line is never longer than the arc, so a target outside these cells is out of reach.
        # Where the whole sphere is within reach, every target has been seen.
        sure = (F.col("best.km") < reach * EARTH_KM * 0.999) if reach < 2 else F.lit(True)
        settled = materialize(best.where(sure), "nearest")
        found = settled if found is None else found.union(settled)
        rest = materialize(rest.join(settled, ["group", "lat", "lon"], "left_anti"), "nearest")
        reach *= GROWTH
    none = unique.select("group", "lat", "lon", F.struct(F.lit(0.0).alias("km"), "id").alias("best")).limit(0)
    found = none if found is None else found
    return found.select("group", "lat", "lon", F.col("best.id").alias("target"), F.col("best.km").alias("distance_km"))


def nearest_secondary_schools(current: DataFrame) -> DataFrame:
    """``NU_ANO_CENSO, CO_ENTIDADE, nearest_school, distance_km`` for active primary schools without secondary classes.

    Only active schools with coordinates take part.  A year without a secondary school
    gives nulls.
    """
    columns = ["NU_ANO_CENSO", "CO_ENTIDADE", "NU_LATITUDE", "NU_LONGITUDE", "QT_MAT_FUND", "QT_MAT_MED"]
    active = current.where("TP_SITUACAO_FUNCIONAMENTO = 1").select(*columns).dropna(subset=columns[:4])
    active = materialize(active, "nearest")
    place = [F.col("NU_ANO_CENSO").alias("group"), F.col("NU_LATITUDE").alias("lat"), F.col("NU_LONGITUDE").alias("lon")]
    origins = active.where("QT_MAT_FUND > 0 and QT_MAT_MED = 0").select("CO_ENTIDADE", *place)
    targets = active.where("QT_MAT_MED > 0").select(F.col("CO_ENTIDADE").alias("id"), *place)
    found = nearest(origins, targets)
    return origins.join(found, ["group", "lat", "lon"], "left").select(
        F.col("group").alias("NU_ANO_CENSO"), "CO_ENTIDADE", F.col("target").alias("nearest_school"), "distance_km"
    )
