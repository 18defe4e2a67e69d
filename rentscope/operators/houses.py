"""House facts filled from other flats of the same house, else from the nearest house that knows them.

The nearest house is found exactly, without comparing all houses with each other.  Places lie on the unit sphere, in
cubic cells that halve from step to step.  Each cell with places to fill keeps only those cells of known places that may
hold the nearest one, as the boxes around their places tell; their smaller cells are compared in the next step.  Few cells
are left for each by geometry, so the work grows with the number of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.session import new_work_dir

HOUSE_FACTS = ["floors_fillna_own", "entrance_count", "elevators_count", "wall_material_fillna_own", "built_year_fillna_own",
               "ceiling_height_fillna_own"]

#: Cells of the finest grid along each axis (a cell is about 400 metres wide), and how many halvings each step undoes.
GRID_BITS, SHIFTS = 15, [12, 10, 8, 6, 4, 2, 0]

_AXES = ["x", "y", "z"]


def fill_from_houses(catalog: DataFrame) -> DataFrame:
    """``offer_id``, ``from_house``, ``from_nearest`` and the house facts of every flat, with nulls filled where possible.

    Flats with one ``house_guid`` form a house, whatever its case and the spaces around it; a null or blank one forms none, and
    such flats stay as they are.  A house's value, and its place, is the most frequent one among its flats, then the smallest.
    Of houses equally near, the one with the smaller guid gives its value.  The two counts tell how many facts came from where.
    """
    guid = F.lower(F.trim("house_guid"))
    flats = catalog.withColumn("house", F.when(guid != "", guid)).select("offer_id", "house", "house_lat", "house_lon", *HOUSE_FACTS)
    housed = flats.where("house is not null")
    work = new_work_dir(catalog.sparkSession, "house_facts")

    values = housed.select("house", F.inline(F.array(*[F.struct(F.lit(i).alias("fact"), F.col(c).alias("value")) for i, c in enumerate(HOUSE_FACTS)])))
    own = _written(values.where("value is not null").groupBy("house", "fact", "value").agg(F.count("*").alias("n"))
                   .groupBy("house", "fact").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("value")), f"{work}/own")
    places = _written(housed.where("house_lat is not null and house_lon is not null")
                      .groupBy("house", F.col("house_lat").alias("lat"), F.col("house_lon").alias("lon")).agg(F.count("*").alias("n"))
                      .groupBy("house").agg(F.min_by(F.struct("lat", "lon"), F.struct(-F.col("n"), "lat", "lon")).alias("place"))
                      .select("house", "place.*"), f"{work}/places")
    missing = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(HOUSE_FACTS) - 1))).alias("fact")).join(own, ["house", "fact"], "left_anti")
    # Houses at one place count once: to be filled they are alike, and only the smallest guid can give its value.
    known = own.join(places, "house").groupBy("fact", "lat", "lon").agg(F.min("house").alias("house"), F.min_by("value", "house").alias("value"))
    nearest = nearest_values(missing.select("fact", "lat", "lon").distinct(), known, work)

    found = own.select("house", "fact", "value", F.lit(False).alias("near")).unionByName(
        missing.join(nearest, ["fact", "lat", "lon"]).select("house", "fact", "value", F.lit(True).alias("near")))
    by_house = found.groupBy("house").agg(*[F.max(F.when(F.col("fact") == i, F.struct("value", "near"))).alias(f"_{c}") for i, c in enumerate(HOUSE_FACTS)])

    def filled(near: bool) -> Column:
        return sum((F.when(F.col(c).isNull() & (F.col(f"_{c}.near") == near), 1).otherwise(0) for c in HOUSE_FACTS), F.lit(0))

    return flats.join(by_house, "house", "left").select(
        "offer_id", filled(False).alias("from_house"), filled(True).alias("from_nearest"),
        *[F.coalesce(F.col(c), F.col(f"_{c}.value")).alias(c) for c in HOUSE_FACTS])


def nearest_values(asked: DataFrame, known: DataFrame, work: str) -> DataFrame:
    """``(fact, lat, lon, value)``: for each place asked the value at the nearest known one, by great-circle distance.

    ``known`` has one row per fact and place, with the ``house`` that decides ties.  Intermediate tables go to ``work``.
    """
    asked, known = _written(_on_sphere(asked), f"{work}/asked"), _written(_on_sphere(known), f"{work}/known")
    pairs = known.select("fact", F.lit(0).cast("long").alias("a_cell"), F.lit(0).cast("long").alias("b_cell")).distinct()
    above = GRID_BITS
    for shift in SHIFTS:
        near = pairs.join(_boxes(asked, shift, above, "a_"), ["fact", "a_cell"]).join(_boxes(known, shift, above, "b_"), ["fact", "b_cell"])
        gaps = [(F.col(f"b_low_{c}") - F.col(f"a_high_{c}"), F.col(f"a_low_{c}") - F.col(f"b_high_{c}")) for c in _AXES]
        at_least = F.sqrt(sum(F.pow(F.greatest(F.lit(0.0), *g), F.lit(2.0)) for g in gaps))
        at_most = F.sqrt(sum(F.pow(F.least(*g), F.lit(2.0)) for g in gaps))
        # Every place in the cell has a known one within the smallest upper bound; a little is added for rounding.
        bound = F.min(at_most).over(Window.partitionBy("fact", "a_inner"))
        pairs = _written(near.select("fact", "a_inner", "b_inner", at_least.alias("at_least"), bound.alias("bound")).where("at_least <= bound + 1e-9")
                         .select("fact", F.col("a_inner").alias("a_cell"), F.col("b_inner").alias("b_cell")), f"{work}/cells-{shift}")
        above = shift
    places = asked.select("fact", "lat", "lon", _cell(0).alias("a_cell"))
    others = known.select("fact", F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "house", "value", _cell(0).alias("b_cell"))
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), F.lit(2.0))
    # The haversine of the angle between two places grows with their distance.
    distance = half("lat", "b_lat") + F.cos(F.radians("lat")) * F.cos(F.radians("b_lat")) * half("lon", "b_lon")
    return pairs.join(places, ["fact", "a_cell"]).join(others, ["fact", "b_cell"]) \
        .groupBy("fact", "lat", "lon").agg(F.min_by("value", F.struct(distance, "house")).alias("value"))


def _on_sphere(places: DataFrame) -> DataFrame:
    """Adds each place's point on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(shift: int) -> Column:
    """The number of a point's cell, 2**shift finest cells wide."""
    most = (1 << GRID_BITS) - 1
    along = [F.shiftright(F.least(F.floor((F.col(c) + 1) * ((most + 1) / 2)), F.lit(most)), shift) for c in _AXES]
    return F.shiftleft(along[0], 2 * GRID_BITS) + F.shiftleft(along[1], GRID_BITS) + along[2]


def _boxes(points: DataFrame, shift: int, above: int, side: str) -> DataFrame:
    """The box around the points of each cell (``inner``), with the larger cell it lies in."""
    return points.groupBy("fact", _cell(above).alias(f"{side}cell"), _cell(shift).alias(f"{side}inner")).agg(
        *[f(c).alias(f"{side}{name}_{c}") for c in _AXES for f, name in ((F.min, "low"), (F.max, "high"))])


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
