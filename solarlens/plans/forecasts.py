"""Forecast jobs: short-range weather forecasts held against what was observed, and the UV index an hour ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarlens.functions import values as V
from solarlens.operators.latest import pick_per_key
from solarlens.plans.archives import archive_files
from solarlens.plans.feeds import uvi_slot_table
from solarlens.plans.stations import stations
from solarlens.session import read_table, stored
from solarlens.sources import archives as A
from solarlens.sources import replies as R

#: Forecast categories and the observed values that they foretell.
OBSERVED = {"SKY": "sky", "T3H": "temperature", "REH": "humidity", "WSD": "wind_speed"}


def forecast_numbers(items: DataFrame) -> DataFrame:
    """The number last forecast for each ``address, issue_at, target_at, category``: column ``forecast``.

    Of several replies that hold one the latest fetched counts, ties by greater ``reply_id``.
    """
    timed = items.where(F.col("issue_at").isNotNull() & F.col("target_at").isNotNull() & F.col("category").isin(*OBSERVED))
    keys = ["reply_id", "address", "fetched_at", "issue_at", "target_at"]
    texts = R.pivot_forecast(timed, keys).unpivot(keys, list(OBSERVED), "category", "text")
    numbers = texts.withColumn("forecast", V.to_double(F.col("text"))).where(F.col("forecast").isNotNull())
    return pick_per_key(numbers, ["address", "issue_at", "target_at", "category"], [F.col("fetched_at"), F.col("reply_id")], ["forecast"])


def observed_numbers(sky: DataFrame, weather: DataFrame) -> DataFrame:
    """Sky and surface-weather archives as one table of ``station_code, target_at, category, observed``."""
    hourly = sky.select("station_code", F.col("datehour").alias("target_at"), F.lit("SKY").alias("category"), F.col("sky").cast("double").alias("observed"))
    named = weather.select("station_code", F.col("datetime").alias("target_at"), *[F.col(c).alias(k) for k, c in OBSERVED.items() if k != "SKY"])
    rows = hourly.unionByName(named.unpivot(["station_code", "target_at"], [k for k in OBSERVED if k != "SKY"], "category", "observed"))
    return rows.where(F.col("observed").isNotNull())


def verify_forecasts(forecasts: DataFrame, observed: DataFrame, places: DataFrame) -> DataFrame:
    """Errors of ``forecasts`` by category and lead time, against the mean observed at that address and time.

    ``places`` says which stations have an address (``address, station_code``); repeats don't count.  A
    forecast without observation counts in ``n_forecasts`` only.
    """
    # The archive has a row a minute; only forecast times are summed up, and that before stations meet addresses.
    wanted = observed.join(forecasts.select("target_at").distinct(), "target_at", "left_semi")
    sums = wanted.groupBy("station_code", "target_at", "category").agg(F.sum("observed").alias("total"), F.count(F.lit(1)).alias("n"))
    at_address = sums.join(places.select("address", "station_code").distinct(), "station_code").groupBy("address", "target_at", "category").agg(
        (F.sum("total") / F.sum("n")).alias("observed"))
    pairs = forecasts.join(at_address, ["address", "target_at", "category"], "left")
    lead = F.timestamp_diff("MINUTE", F.col("issue_at"), F.col("target_at")).cast("int")
    return pairs.groupBy("category", lead.alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.count("observed").alias("n_pairs"),
        F.avg(F.when(F.col("observed").isNotNull(), F.col("forecast"))).alias("mean_forecast"), F.avg("observed").alias("mean_observed"),
        F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mae"))


def forecast_verification(spark: SparkSession, root: str) -> DataFrame:
    """How well the short-range forecasts foretold sky, temperature, humidity and wind speed, by lead time."""
    forecasts = forecast_numbers(R.forecast_items(read_table(spark, root, "forecast_replies"))).transform(stored)
    files = archive_files(spark, root)
    observed = observed_numbers(A.sky_rows(files), A.asos_rows(A.asos_lines(files)))
    return verify_forecasts(forecasts, observed, stations(spark, root).where("kind = 'asos'"))


#: Dates from this day of the month on are forecast but never learned from.
FIRST_HELD_OUT_DAY = 21
#: So many measurements of the whole year stand beside those of the month, for months with few.
YEAR_WEIGHT = 4
#: Pull towards no change, in squared units of the UV index.
DAMPING = 0.1
_SUMS = {"n": "1D", "x": "now", "y": "later", "xx": "now * now", "xy": "now * later"}


def with_hour_later(slots: DataFrame) -> DataFrame:
    """Slots with the UV index (``now``) and that one hour later on the same date (``later``), where both are known."""
    minute = F.hour("slot_at") * 60 + F.minute("slot_at")
    rows = slots.where(F.col("tuvi").isNotNull()).select("station_code", "slot_at", F.col("tuvi").alias("now"), minute.alias("minute"))
    # A station has at most one slot a minute, so a window holds one day of one station.
    day = Window.partitionBy("station_code", F.to_date("slot_at")).orderBy("minute").rangeBetween(60, 60)
    return rows.withColumn("later", F.max("now").over(day)).where(F.col("later").isNotNull())


def hour_ahead(slots: DataFrame) -> DataFrame:
    """Forecast the UV index one hour ahead, for all slots on held-out dates.

    The value an hour later is a straight line of the present one, fitted for each month and time of
    day over all stations: the sun's course gives the change, the present value the clouds and haze.
    Times of day that no learning date has are forecast as unchanged.  Forecasts are never negative.
    """
    pairs = with_hour_later(slots).withColumn("month", F.month("slot_at")).transform(stored)
    held_out = F.dayofmonth("slot_at") >= FIRST_HELD_OUT_DAY
    learned = pairs.where(~held_out & (F.abs("now") < float("inf")) & (F.abs("later") < float("inf")))
    monthly = learned.groupBy("month", "minute").agg(*[F.sum(F.expr(c)).alias(f"m_{k}") for k, c in _SUMS.items()])
    yearly = monthly.groupBy("minute").agg(*[F.sum(f"m_{k}").alias(f"y_{k}") for k in _SUMS])
    # There are at most 1,440 minutes in 12 months, whatever the input.
    asked = pairs.where(held_out).join(F.broadcast(yearly), "minute", "left").join(F.broadcast(monthly), ["month", "minute"], "left")

    def total(k: str) -> Column:
        return F.coalesce(f"m_{k}", F.lit(0.0)) + F.col(f"y_{k}") * (YEAR_WEIGHT / F.col("y_n"))

    sums = asked.select("station_code", "slot_at", "now", "later", *[total(k).alias(k) for k in _SUMS])
    mean_x, mean_y = F.col("x") / F.col("n"), F.col("y") / F.col("n")
    slope = (F.col("xy") - F.col("x") * mean_y + DAMPING) / (F.col("xx") - F.col("x") * mean_x + DAMPING)
    line = F.coalesce(mean_y + slope * (F.col("now") - mean_x), "now")
    return sums.select(
        "station_code", "slot_at", F.col("now").alias("tuvi_now"), F.col("later").alias("tuvi_later"), F.greatest(F.nanvl(line, F.lit(0.0)), F.lit(0.0)).alias("predicted"))


def uvi_hour_ahead(spark: SparkSession, root: str) -> DataFrame:
    """The UV index of every network station forecast one hour ahead, beside what was then measured."""
    return hour_ahead(uvi_slot_table(spark, root))
