"""Station enrichment and selection: geocoding, forecast grid cells, selectors.

Lookups that the original tools made one station at a time are expressed as joins.
No side is broadcast by a hint: adaptive execution does so where it has measured a side
as small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarlens.operators.latest import pick_per_key
from solarlens.session import stored
from solarlens.sources.replies import geocode_coordinates

# Grid cell used when an address cannot be walked down the province/district/town tree.
FALLBACK_CELL = (63, 111)

EARTH_RADIUS_KM = 6371.0
# Search distances in km, one after the other; the last is longer than any way on the earth.
SEARCH_KM = (10, 40, 160, 640, 2560, 10240, 40960)


def geocode_stations(stations: DataFrame, replies: DataFrame) -> DataFrame:
    """Stations with ``lat``/``lon`` from the latest reply for their exact address.

    Latest is by ``fetched_at``, ties by greater ``reply_id``.  From its first document
    the road address wins over the lot address.  No match, no document or unreadable
    numbers give null coordinates.
    """
    coords = geocode_coordinates(replies)
    latest = pick_per_key(
        coords.where(F.col("address").isNotNull()),
        ["address"],
        [F.col("fetched_at"), F.col("reply_id")],
        ["lat", "lon"],
    )
    return stations.join(latest, "address", "left").select(
        "station_id", "location", "station_code", "address", "lat", "lon", *[
            c for c in stations.columns if c not in ("station_id", "location", "station_code", "address")
        ]
    )


def forecast_cells(stations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stations with the forecast grid cell of their address: ``nx, ny, matched``.

    The trimmed address is split on runs of white space; tokens 1-3 must name a
    level-1 node, a level-2 child of it and a level-3 child of that.  When a name
    repeats under one parent the greatest ``node_code`` wins.  Any miss gives the
    fallback cell with ``matched`` false.
    """
    named = pick_per_key(
        nodes.select("parent_code", "level", "name", "node_code", "nx", "ny"),
        ["parent_code", "level", "name"],
        [F.col("node_code")],
        ["node_code", "nx", "ny"],
    )
    lvl = [named.where(F.col("level") == i).select(
        F.col("parent_code").alias(f"p{i}"), F.col("name").alias(f"n{i}"),
        F.col("node_code").alias(f"c{i}"), F.col("nx").alias(f"x{i}"), F.col("ny").alias(f"y{i}"),
    ) for i in (1, 2, 3)]
    tokens = F.split(F.trim(F.col("address")), r"\s+")
    s = stations.select(
        "station_id", "address",
        F.when(F.size(tokens) >= 3, F.get(tokens, 0)).alias("t1"),
        F.when(F.size(tokens) >= 3, F.get(tokens, 1)).alias("t2"),
        F.when(F.size(tokens) >= 3, F.get(tokens, 2)).alias("t3"),
    )
    j1 = s.join(lvl[0], (F.col("t1") == F.col("n1")) & F.col("p1").isNull(), "left")
    j2 = j1.join(lvl[1], (F.col("t2") == F.col("n2")) & (F.col("p2") == F.col("c1")), "left")
    j3 = j2.join(lvl[2], (F.col("t3") == F.col("n3")) & (F.col("p3") == F.col("c2")), "left")
    matched = F.col("c3").isNotNull()
    return j3.select(
        "station_id",
        "address",
        F.when(matched, F.col("x3")).otherwise(F.lit(FALLBACK_CELL[0])).cast("int").alias("nx"),
        F.when(matched, F.col("y3")).otherwise(F.lit(FALLBACK_CELL[1])).cast("int").alias("ny"),
        matched.alias("matched"),
    )


def resolve_selectors(stations: DataFrame, selectors: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Station selectors to ``selector, station_id, station_code`` rows.

    A selector is ``all:<kind>`` (every station of that kind), ``group:<name>,<name>``
    (stations named by any member), an alias listed in ``aliases`` (``alias, name``),
    or a station name.  Names compare after trimming edge blanks; an unknown name
    selects nothing.
    """
    sel = selectors.select("selector")
    if aliases is not None:
        sel = sel.join(aliases.select(F.col("alias").alias("selector"), F.col("name").alias("_alias")),
                       "selector", "left")
    else:
        sel = sel.withColumn("_alias", F.lit(None).cast("string"))
    is_kind = F.col("selector").startswith("all:")
    is_group = F.col("selector").startswith("group:")
    names = (
        F.when(is_kind, F.array().cast("array<string>"))
        .when(is_group, F.split(F.substr(F.col("selector"), F.lit(7)), ","))
        .when(F.col("_alias").isNotNull(), F.array(F.col("_alias")))
        .otherwise(F.array(F.col("selector")))
    )
    by_name = sel.select("selector", F.explode(names).alias("_name")).select(
        "selector", F.trim("_name").alias("_name")
    )
    by_kind = sel.where(is_kind).select("selector", F.substr(F.col("selector"), F.lit(5)).alias("kind"))
    st = stations.select("station_id", "station_code", "kind", F.trim("name").alias("_name"))
    named = by_name.join(st, "_name").select("selector", "station_id", "station_code")
    kinded = by_kind.join(st, "kind").select("selector", "station_id", "station_code")
    return named.unionByName(kinded).distinct()


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance of two places given in degrees, on a sphere (haversine formula); 0 for equal coordinates."""
    north, east = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    half_chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def _cubes(size: float) -> list[Column]:
    """Position of ``lat``/``lon`` in a grid of cubes that fills space, so that no pole or date line cuts it."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(x * (EARTH_RADIUS_KM / size)).alias(f"_{i}") for i, x in enumerate(axes)]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct ``lat, lon`` of ``points`` the closest of ``places``: its ``place_id, place_code, distance_km``.

    ``places`` has ``lat, lon, place_id, place_code``.  Distances that agree to the millimetre are ties,
    which go to the smallest ``place_id``.  Places are looked for in neighbouring cubes of a grid; points
    that have none within the cubes' size go on with larger cubes.  So no point meets all places.
    """
    nearest = F.min(F.struct("place_id", "place_code")).alias("place")
    places = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy("lat", "lon").agg(nearest).transform(stored)
    searched = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon").distinct()
    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    found = None
    for size in SEARCH_KM:
        around = searched.select("lat", "lon", *_cubes(size))
        for axis in ("_0", "_1", "_2"):
            around = around.withColumn("_step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        held = places.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "place", *_cubes(size))
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        met = around.join(held, ["_0", "_1", "_2"]).withColumn("distance_km", distance).where(F.col("distance_km") <= size)
        best = pick_per_key(met, ["lat", "lon"], [F.round("distance_km", 6), F.col("place.place_id")], ["place", "distance_km"], largest=False)
        judged = searched.join(best, ["lat", "lon"], "left").transform(stored)
        done = judged.where(F.col("place").isNotNull()).select("lat", "lon", "place.*", "distance_km")
        found = done if found is None else found.unionByName(done)
        searched = judged.where(F.col("place").isNull()).select("lat", "lon")
        if searched.isEmpty() or places.isEmpty():
            break
    return found


def station_register(stations: DataFrame, replies: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row for each station (``kind``, ``station_code``) of a list that may name it several times.

    Name, address, coordinates and forecast cell are those of the listing with the smallest
    ``station_id``; ``n_listed`` counts the listings.  ``nearest_airq`` is the code of the closest
    air-quality station with coordinates, ``distance_km`` away; both are null for air-quality
    stations and for stations without coordinates.
    """
    listed = pick_per_key(
        stations.withColumn("name", F.trim("name")), ["kind", "station_code"], [F.col("station_id")],
        ["station_id", "location", "name", "address"], largest=False, count_as="n_listed",
    ).transform(stored)
    cells = forecast_cells(listed, nodes).select(F.col("station_id").alias("_id"), F.col("address").alias("_address"), "nx", "ny").distinct()
    placed = geocode_stations(listed, replies)
    placed = placed.join(cells, (F.col("station_id") == F.col("_id")) & F.col("address").eqNullSafe(F.col("_address")), "left").transform(stored)
    is_airq = F.col("kind").eqNullSafe(F.lit("airq"))
    airq = placed.where(is_airq).select("lat", "lon", F.col("station_id").alias("place_id"), F.col("station_code").alias("place_code"))
    near = nearest_places(placed.where(~is_airq), airq)
    return placed.join(near, ["lat", "lon"], "left").select(
        "kind", "station_code", "station_id", "n_listed", "name", "address", "lat", "lon", "nx", "ny",
        F.when(~is_airq, F.col("place_code")).alias("nearest_airq"), F.when(~is_airq, F.col("distance_km")).alias("distance_km"),
    )
