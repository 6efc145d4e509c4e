"""Finding schools that went on under a new code, by similar names at nearby places.

A code that first appears after another one ended may be the same school.  The two are
compared where their places share a cell of the globe and their names share one of their
rarest trigrams.  Neither loses a match: cells reach as far as ``MAX_KM``, and two sets with
a Jaccard similarity of ``s`` always share one of the first ``n - ceil(s * n) + 1`` of their
``n`` elements, in any common order.  Codes with equal names, places and years are compared
once, however many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_accents
from tessera.operators.nearest import EARTH_KM, great_circle_km
from tessera.plans.workspace import materialize

MAX_KM = 1.0
SIMILARITY = 0.5
CELL_KM = 4 * MAX_KM


def plain_name(name: Column) -> Column:
    """Letters A-Z, digits and single blanks, with a blank at either end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.upper(strip_accents(name)), "[^A-Z0-9]+", " ")), F.lit(" "))


def trigrams(name: Column) -> Column:
    """The distinct runs of three characters of a plain name."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) - 2), lambda i: F.substring(name, i, F.lit(3))))


def _point(lat: Column, lon: Column) -> Column:
    """A point on the globe in space, in kilometres from its centre."""
    lat, lon = F.radians(lat), F.radians(lon)
    axes = {"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)}
    return F.struct(*((at * EARTH_KM).alias(name) for name, at in axes.items()))


def _lives(rows: DataFrame) -> DataFrame:
    """Each code's first and last year, with the name and place it had at either end where these are known."""
    known = F.col("NO_ENTIDADE").isNotNull() & F.col("NU_LATITUDE").isNotNull() & F.col("NU_LONGITUDE").isNotNull()
    year, seen = F.col("NU_ANO_CENSO"), F.struct(plain_name(F.col("NO_ENTIDADE")).alias("name"), F.col("NU_LATITUDE").alias("lat"), F.col("NU_LONGITUDE").alias("lon"))
    at = F.struct(year.alias("year"), seen.alias("seen"))
    return rows.where("CO_ENTIDADE is not null").groupBy("CO_ENTIDADE").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.min(F.when(known, at))["seen"].alias("begun"),
        F.max(F.when(known, at))["seen"].alias("ended"),
    )


def _postings(ends: DataFrame, counts: DataFrame, reach: float) -> DataFrame:
    """``ends`` with their points, once for each cell within ``reach`` and each of the name's rarest trigrams."""
    grams = ends.select("name").distinct().select("name", F.explode(trigrams(F.col("name"))).alias("gram"))
    ordered = grams.join(F.broadcast(counts), "gram").groupBy("name").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    size = F.size("grams")
    rarest = ordered.select("name", size.alias("size"), F.slice("grams", F.lit(1), size - F.ceil(size * SIMILARITY).cast("int") + 1)["gram"].alias("grams"))
    placed = ends.withColumn("at", _point(F.col("lat"), F.col("lon"))).select(*ends.columns, "at.*")
    cell = lambda km: F.floor(km / CELL_KM)
    for axis in "xyz":
        at = F.col(f"p{axis}")
        placed = placed.select("*", F.explode(F.sequence(cell(at - reach), cell(at + reach))).alias(axis))
    rows = placed.join(rarest, "name").select("*", F.posexplode("grams").alias("before", "gram"))
    return rows.withColumn("rest", F.col("size") - F.col("before")).drop("grams", "before")


def code_changes(rows: DataFrame) -> DataFrame:
    """``CO_ENTIDADE, first_year, previous_code, previous_last_year, similarity, distance_km``.

    For each code that begins after another one with a similar name ended nearby, the
    most similar such code; among equals the nearest, then the one that ended last, then
    the smallest.  ``rows`` are school rows of all years.  Codes that never had a name and
    coordinates in the same year take no part.
    """
    lives = materialize(_lives(rows), "code_changes")
    end = lambda seen, year: lives.where(f"length({seen}.name) > 2").groupBy(f"{seen}.name", f"{seen}.lat", f"{seen}.lon", F.col(year).alias("year"))
    code = F.min("CO_ENTIDADE").alias("code")
    # Most codes are there from the first year to the last: nothing ended before them, and nothing began after them.
    first_end, last_begin = lives.agg(F.min("last_year"), F.max("first_year")).first()
    begun = end("begun", "first_year").agg(code).where(F.col("year") > F.lit(first_end))
    ended = end("ended", "last_year").agg(code).where(F.col("year") < F.lit(last_begin))
    names = begun.select("name").union(ended.select("name"))
    # Plain names have 37 different characters, so there are at most 50,653 trigrams.
    counts = names.select(F.explode(trigrams(F.col("name"))).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    counts = materialize(counts, "code_changes")

    before = _postings(ended, counts, 0.0)
    before = before.select("x", "y", "z", "gram", *(F.col(c).alias(f"old_{c}") for c in ("name", "lat", "lon", "year", "code", "px", "py", "pz", "size", "rest")))
    # A straight line is never longer than the arc, and is quicker to compare.
    straight = sum((F.col(c) - F.col(f"old_{c}")) * (F.col(c) - F.col(f"old_{c}")) for c in ("px", "py", "pz"))
    near = (F.col("old_year") < F.col("year")) & (straight <= (MAX_KM * 1.001) ** 2)
    # At the first trigram that two names share, all others that they share are still to come.
    enough = F.least("rest", "old_rest") * (1 + SIMILARITY) >= (F.col("size") + F.col("old_size")) * SIMILARITY
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("old_lat"), F.col("old_lon"))
    met = _postings(begun, counts, MAX_KM * 1.001).join(before, ["x", "y", "z", "gram"]).where(near & enough).withColumn("km", km)
    sides = ["name", "lat", "lon", "year"]
    pairs = met.where(F.col("km") <= MAX_KM).select(*sides, "old_name", "old_year", "old_code", "km").distinct()
    a, b = trigrams(F.col("name")), trigrams(F.col("old_name"))
    alike = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    order = F.struct(F.col("alike"), -F.col("km"), F.col("old_year"), -F.col("old_code"))
    best = pairs.withColumn("alike", alike).where(F.col("alike") >= SIMILARITY).groupBy(*sides)
    best = best.agg(F.max_by(F.struct("old_code", "old_year", "alike", "km"), order).alias("best"))
    found = lives.select("CO_ENTIDADE", F.col("first_year").alias("year"), "begun.*").join(best, sides)
    return found.select(
        "CO_ENTIDADE",
        F.col("year").alias("first_year"),
        F.col("best.old_code").alias("previous_code"),
        F.col("best.old_year").alias("previous_last_year"),
        F.col("best.alike").alias("similarity"),
        F.col("best.km").alias("distance_km"),
    )
