"""Jobs that set light measurements against the sky, the UV network, the sun and the air.

Two tables of different pace meet here.  Each is reduced to one row for each key before they are
joined, so no row of one multiplies rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlens.functions import timekeys as T
from solarlens.functions import values as V
from solarlens.functions.calendar import with_clear_flag
from solarlens.operators.latest import pick_per_key
from solarlens.operators import reference
from solarlens.operators.reference import mean_spectra
from solarlens.plans.entries import metrics_with_site
from solarlens.plans.feeds import sun_angle_pages_parse, uvi_slot_table
from solarlens.plans.pm_log import hourly_latest, pm_log, with_grades
from solarlens.plans.spectra import valid_entries, valid_entries_with_metrics
from solarlens.plans.stations import selectors_from_stations, station_registry, stations
from solarlens.session import keep_filters_above


def on_clear_days(entries: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Entries measured on a day of the clear-sky calendar; a caller's calendar has a column ``date``."""
    flagged = with_clear_flag(keep_filters_above(entries).withColumn("_day", F.to_date("measured_at")), "_day", calendar, "_clear")
    return flagged.where("_clear = 1").drop("_day", "_clear")


def half_hour(measured_at) -> F.Column:
    """Time of day as ``HH:mm``, floored to 30 minutes."""
    return T.floor_minutes(F.date_format(measured_at, "HH:mm"), 30)


def reference_spectra(entries: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Mean clear-sky spectrum of every season and half-hour: ``season, slot, wl, n, mean_ird``."""
    keyed = on_clear_days(entries.select("measured_at", "spectrum"), calendar).select(
        T.season(F.month("measured_at")).alias("season"), half_hour(F.col("measured_at")).alias("slot"), "spectrum")
    return mean_spectra(keyed, ["season", "slot"]).withColumn("season", F.col("season").cast("int"))


def clear_day_reference_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Reference daylight spectra: mean irradiance of all clear-sky measurements of a season and half-hour."""
    return reference_spectra(valid_entries(spark, root))


def daylight_components(spark: SparkSession, root: str) -> DataFrame:
    """The typical daylight spectrum and the three main ways in which measured spectra depart from it."""
    return reference.daylight_components(valid_entries(spark, root))


def light_clear_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Daily curve of UV index and colour temperature on clear-sky days, by half-hour."""
    cct = V.to_double(F.try_element_at(F.col("results"), F.lit("CCT")))
    entries = valid_entries_with_metrics(spark, root).select("measured_at", "uvi", cct.alias("cct"))
    return on_clear_days(entries).groupBy(F.to_date("measured_at").alias("date"), half_hour(F.col("measured_at")).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("uvi").alias("mean_uvi"), F.avg("cct").alias("mean_cct"))


def site_against_network(metrics: DataFrame, slots: DataFrame) -> DataFrame:
    """Mean UV index of every site and ten-minute slot beside that of the network in the same slot.

    ``metrics`` has ``site``, ``measured_at`` and ``uvi``; ``slots`` one row for each station and slot.
    """
    measured = keep_filters_above(metrics.select("site", "measured_at", "uvi")).where(F.col("measured_at").isNotNull() & F.col("uvi").isNotNull())
    sites = measured.groupBy("site", T.minute_floor(F.col("measured_at"), 10).alias("slot_at")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.avg("uvi").alias("site_uvi"))
    network = slots.where(F.col("tuvi").isNotNull()).groupBy("slot_at").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("tuvi").alias("network_uvi"))
    return sites.join(network, "slot_at", "left").select(
        "site", "slot_at", "n_entries", "site_uvi", F.coalesce("n_stations", F.lit(0).cast("long")).alias("n_stations"), "network_uvi")


def uvi_site_vs_network(spark: SparkSession, root: str) -> DataFrame:
    """The site spectrometers against the national UV network, slot by slot."""
    return site_against_network(metrics_with_site(spark, root), uvi_slot_table(spark, root))


def with_sun_position(slots: DataFrame, uv_stations: DataFrame, positions: DataFrame) -> DataFrame:
    """UV-index slots with the sun's position at the same place and time; others give no row.

    A station's place is its address, compared as written.  Of several positions for one station and
    time the one from the page with the greatest ``page_id`` counts.
    """
    angles = ["azimuth", "altitude", "solar_zenith"]

    def latest(rows: DataFrame, place: str) -> DataFrame:
        return pick_per_key(rows, [place, "datetime"], [F.col("page_id"), *map(F.col, angles)], ["page_id", *angles])

    # Pages of one address are reduced first, as a few addresses hold most of them.
    by_address = latest(positions.where(F.col("solar_zenith").isNotNull()), "address")
    places = uv_stations.select("station_code", "address").where(F.col("address").isNotNull()).distinct()
    by_station = latest(by_address.join(places, "address"), "station_code").withColumnRenamed("datetime", "slot_at")
    return slots.where(F.col("tuvi").isNotNull()).join(by_station, ["station_code", "slot_at"]).select("station_code", "slot_at", "tuvi", *angles)


def uvi_solar_zenith(spark: SparkSession, root: str) -> DataFrame:
    """The UV index of every network station beside the sun's position."""
    return with_sun_position(uvi_slot_table(spark, root), stations(spark, root).where("kind = 'uv'"), sun_angle_pages_parse(spark, root))


def light_with_air_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every light measurement beside the particulate levels of the nearest air-quality station at that hour."""
    _, aliases = selectors_from_stations(stations(spark, root))
    nearest = aliases.where("alias = 'nearest'").select(F.col("name").alias("_name"))
    log = pm_log(spark, root)
    air = with_grades(hourly_latest(log.join(nearest, F.trim(log["station"]) == F.col("_name"), "left_semi")))
    entries = valid_entries_with_metrics(spark, root).select("file_id", "measured_at", "uvi", "uva", "swr", "lwr")
    hourly = keep_filters_above(entries).withColumn("datehour", T.hour_floor(F.col("measured_at")))
    return hourly.join(air.select("datehour", "pm10", "pm25", "pm10_grade", "pm25_grade"), "datehour", "left").select(
        "file_id", "measured_at", "datehour", "uvi", "uva", "swr", "lwr", "pm10", "pm25", "pm10_grade", "pm25_grade")


def index_by_grade(slots: DataFrame, register: DataFrame, air: DataFrame) -> DataFrame:
    """Mean UV index of every network station by season, hour and PM10 grade of its nearest air-quality station.

    ``register`` lists every station once, ``air`` has one graded row for each station name and hour.
    Slots without a grade don't count.  Slots are summed up by hour before they meet the air, so a slot
    counts once.
    """
    names = register.where("kind = 'airq'").select(F.col("station_code").alias("nearest_airq"), F.col("name").alias("station"))
    nearest = register.where("kind = 'uv'").join(names, "nearest_airq").select("station_code", "station")
    hours = slots.where(F.col("tuvi").isNotNull()).groupBy("station_code", T.hour_floor(F.col("slot_at")).alias("datehour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tuvi").alias("uvi"))
    graded = hours.join(nearest, "station_code").join(air.where(F.col("pm10_grade").isNotNull()), ["station", "datehour"])
    keys = ["station_code", T.season(F.month("datehour")).alias("season"), F.hour("datehour").alias("hour"), "pm10_grade"]
    n = F.sum("n")
    return graded.groupBy(*keys).agg(n.alias("n_slots"), (F.sum("uvi") / n).alias("mean_uvi"), (F.sum(F.col("pm10") * F.col("n")) / n).alias("mean_pm10"))


def uvi_by_particulates(spark: SparkSession, root: str) -> DataFrame:
    """How far particulates dim the UV index: the UV network by PM10 grade of the air nearby."""
    register = station_registry(spark, root)
    near = register.where("kind = 'airq'").join(register.select(F.col("nearest_airq").alias("station_code")), "station_code", "left_semi")
    log = pm_log(spark, root)
    log = log.join(near.select(F.col("name").alias("_name")), F.trim(log["station"]) == F.col("_name"), "left_semi")
    return index_by_grade(uvi_slot_table(spark, root), register, with_grades(hourly_latest(log)).select("station", "datehour", "pm10", "pm10_grade"))


#: Erythemal irradiance of one unit of the UV index in W/m2, and the seconds of a slot.
IRRADIANCE_OF_INDEX, SLOT_SECONDS = 1 / 40, 600


def uvi_daily_dose(spark: SparkSession, root: str) -> DataFrame:
    """Daily erythemal dose of every network station in J/m2, from its ten-minute UV index."""
    measured = uvi_slot_table(spark, root).where(F.col("tuvi").isNotNull())
    return measured.groupBy("station_code", "date").agg(
        F.count(F.lit(1)).alias("n_slots"), (F.sum("tuvi") * (IRRADIANCE_OF_INDEX * SLOT_SECONDS)).alias("euv_j"))
