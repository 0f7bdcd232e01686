"""How businesses rate among their competitors nearby.

Places are points in space, so neither a pole nor the 180th meridian is special. They are sorted into
cubes as wide as the distance asked for, and only neighbouring cubes are compared. Where two cubes hold
many businesses, both are cut in halves along each axis, again and again: cubes that lie wholly within the
distance of each other count by how many businesses have which rating, and only the rest is compared one
by one. A dense city, or a mall with thousands of listings, so costs far less than all its pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from reviewlens.operators.categories import category_association_clean
from reviewlens.session import stored

EARTH_KM = 6371.0
# Two cubes are compared business by business if that makes no more pairs than this.
DIRECT_PAIRS = 100_000
# Cubes this often halved are millimetres wide, and count as points.
FINEST = 24
# Ratings are means; a smaller difference is rounding.
SAME_RATING = 1e-9


def rated_places(business: DataFrame, within_km: float) -> DataFrame:
    """Open businesses with ``rating``, and ``x``, ``y``, ``z`` in units of the straight line ``within_km`` apart."""
    unit = 2 * math.sin(min(within_km / EARTH_KM, math.pi) / 2)
    latitude, longitude = F.radians("place.latitude"), F.radians("place.longitude")
    return (business.filter("is_open = 1 and stars is not null and latitude between -90 and 90 and longitude between -180 and 180")
            .groupBy("business_id").agg(F.avg("stars").alias("rating"), F.min(F.struct("latitude", "longitude")).alias("place"))
            .select("business_id", "rating", (F.cos(latitude) * F.cos(longitude) / unit).alias("x"),
                    (F.cos(latitude) * F.sin(longitude) / unit).alias("y"), (F.sin(latitude) / unit).alias("z")))


def _in_cubes(places: DataFrame, level: int) -> DataFrame:
    return places.withColumn("cube", F.array(*(F.floor(F.col(axis) * float(1 << level)) for axis in "xyz")))


def _squares(gap) -> Column:
    """Sum over the axes of ``gap`` squared, for the distance of cubes ``a`` and ``b`` in cubes."""
    steps = F.zip_with("a", "b", lambda a, b: gap(F.abs(a - b)) * gap(F.abs(a - b)))
    return steps[0] + steps[1] + steps[2]


def _judged(pairs: DataFrame, level: int, direct_pairs: int) -> DataFrame:
    """``pairs`` of cubes that may hold competitors, with ``how`` to compare them: whole, direct or finer."""
    limit = 4 ** level
    inside = _squares(lambda d: d + 1) <= limit
    finer = F.lit("finer")
    if level == FINEST:
        inside, finer = _squares(lambda d: d) <= limit, F.lit("apart")
    return (pairs.filter(_squares(lambda d: F.greatest(d - 1, F.lit(0))) <= limit)
            .withColumn("how", F.when(inside, "whole").when(F.col("n_a") * F.col("n_b") <= direct_pairs, "direct").otherwise(finer)))


def _counted_whole(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Competitors of each business in cubes that lie within the distance as a whole."""
    rated = members.groupBy("category", "cube", "rating").agg(F.count(F.lit(1)).alias("n"))
    own = rated.select("category", F.col("cube").alias("a"), "rating")
    other = rated.select("category", F.col("cube").alias("b"), F.col("rating").alias("theirs"), "n")
    better = F.col("theirs") > F.col("rating") + SAME_RATING
    counts = (pairs.join(own, ["category", "a"]).join(other, ["category", "b"]).groupBy("category", F.col("a").alias("cube"), "rating")
              # A business isn't its own competitor.
              .agg((F.sum("n") - F.max((F.col("a") == F.col("b")).cast("long"))).alias("competitors"),
                   F.sum(F.when(better, F.col("n")).otherwise(0)).alias("better")))
    return members.join(counts, ["category", "cube", "rating"]).select("business_id", "category", "competitors", "better")


def _counted_directly(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Competitors of each business in the other cubes, by their own distance."""
    own = members.withColumnRenamed("cube", "a")
    other = members.select("category", F.col("cube").alias("b"), F.col("business_id").alias("their_id"),
                           F.col("rating").alias("theirs"), *(F.col(axis).alias(f"their_{axis}") for axis in "xyz"))
    apart = sum((F.pow(F.col(axis) - F.col(f"their_{axis}"), 2) for axis in "xyz"), F.lit(0.0))
    return (pairs.join(own, ["category", "a"]).join(other, ["category", "b"]).filter((apart <= 1) & (F.col("business_id") != F.col("their_id")))
            .groupBy("business_id", "category")
            .agg(F.count(F.lit(1)).alias("competitors"),
                 F.sum((F.col("theirs") > F.col("rating") + SAME_RATING).cast("long")).alias("better")))


def nearby_competitor_rank(business: DataFrame, within_km: float = 10.0, direct_pairs: int = DIRECT_PAIRS) -> DataFrame:
    """Rank of each open business by listed rating among those of the same category within ``within_km``.

    A business listed several times has the mean of its ratings and the southernmost, then westernmost of its
    places. Closed businesses and those without a rating or a valid place take no part.

    Columns: ``business_id``, ``category``, ``rating``, ``n_competitors`` and ``rank``, 1 for the best; equals share a rank.
    """
    places = stored(rated_places(business, within_km).join(category_association_clean(business), "business_id"), "rated-places")

    def cubes(level: int, name: str) -> DataFrame:
        return (_in_cubes(places, level).groupBy("category", F.col("cube").alias(name))
                .agg(F.count(F.lit(1)).alias(f"n_{name}")))

    around = cubes(0, "a")
    for axis in "xyz":
        around = around.withColumn(f"to_{axis}", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    beside = F.array(*(F.col("a")[k] + F.col(f"to_{axis}") for k, axis in enumerate("xyz")))
    pairs = around.withColumn("b", beside).join(cubes(0, "b"), ["category", "b"])

    counts = []
    for level in range(FINEST + 1):
        judged = stored(_judged(pairs.select("category", "a", "b", "n_a", "n_b"), level, direct_pairs), "cube-pairs")
        members = _in_cubes(places, level)
        counts.append(stored(_counted_directly(judged.filter("how = 'direct'"), members)
                             .unionByName(_counted_whole(judged.filter("how = 'whole'"), members)), "competitors"))
        dense = judged.filter("how = 'finer'").select("category", F.col("a").alias("from_a"), F.col("b").alias("from_b"))
        if dense.isEmpty():
            break
        halves = [cubes(level + 1, name).withColumn(f"from_{name}", F.transform(name, lambda at: F.shiftright(at, 1))) for name in "ab"]
        pairs = dense.join(halves[0], ["category", "from_a"]).join(halves[1], ["category", "from_b"])

    found = (reduce(DataFrame.unionByName, counts).groupBy("business_id", "category")
             .agg(F.sum("competitors").alias("competitors"), F.sum("better").alias("better")))
    return places.join(found, ["business_id", "category"], "left").select(
        "business_id", "category", "rating", F.coalesce("competitors", F.lit(0)).alias("n_competitors"),
        (F.coalesce("better", F.lit(0)) + 1).alias("rank"))
