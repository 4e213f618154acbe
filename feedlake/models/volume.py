"""A seasonal model of each world's hourly volume: daily level x weekday x hour of day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.epoch import DAY, HOUR, day_start, floor_to, utc_date, utc_hour
from feedlake.functions.events import EXPECTED_WORLDS
from feedlake.operators.ranges import date_span
from feedlake.sources.scratch import materialize

FORECAST_DAYS = 7
WORLD_HOUR_KEYS = ["world_id", "hour_start"]

# Smoothing kernel that spreads an hour's events over the previous, current and next hour.
_SMOOTHING = [0.25, 0.5, 0.25]
# Pseudo-count, in days, used to shrink each weekday factor toward 1.
_WEEKDAY_PRIOR = 3


def hourly_volume(events: DataFrame, *group_cols: Column) -> DataFrame:
    """Count event occurrences (`n`) per world, hour and `group_cols`."""
    grouped = events.groupBy(
        "world_id", floor_to("timestamp", HOUR).alias("hour_start"), *group_cols
    )
    return grouped.agg(F.sum("_repeated").alias("n"))


def build_world_hour_grid(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Build one row per expected world and hour in [`start`, `end`), given in epoch seconds."""
    worlds = F.explode(F.lit(list(EXPECTED_WORLDS)))
    return spark.range(start, end, HOUR).select(worlds, "id").toDF(*WORLD_HOUR_KEYS)


def with_baseline_volume(hours: DataFrame, history: DataFrame) -> DataFrame:
    """Add the baseline `n_usual` per world and hour, fitted to the `hourly_volume` in `history`.

    Levels and weekday factors are medians over the days that have rows, so they are robust to
    missing days and days that were appended twice. A world without history gets 0.
    """
    by_world = Window.partitionBy("world_id")
    daily_volume = (
        history.groupBy("world_id", utc_date("hour_start").alias("date"))
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {"weekday": F.weekday("date"), "level": F.median("n").over(by_world)}
        )
    )
    data_weight = F.count("*") / (F.count("*") + _WEEKDAY_PRIOR)
    weekday_factors = daily_volume.groupBy("weekday").agg(
        (1 + data_weight * (F.median(F.col("n") / F.col("level")) - 1)).alias("factor")
    )
    hour_of_day = F.pmod(utc_hour("hour_start") + F.col("shift") - 1, F.lit(24))
    hourly_profile = (
        history.select("*", F.posexplode(F.lit(_SMOOTHING)).alias("shift", "part"))
        .groupBy("world_id", hour_of_day.alias("hour_of_day"))
        .agg(F.sum(F.col("n") * F.col("part")).alias("n"))
        .select(
            "world_id",
            "hour_of_day",
            (F.col("n") / F.sum("n").over(by_world)).alias("share"),
        )
        .join(daily_volume.select("world_id", "level").distinct(), "world_id")
    )
    baseline = F.col("level") * F.col("share") * F.coalesce("factor", F.lit(1.0))
    return (
        hours.withColumn("hour_of_day", utc_hour("hour_start"))
        .withColumn("weekday", F.weekday(utc_date("hour_start")))
        .join(hourly_profile, ["world_id", "hour_of_day"], "left")
        .join(weekday_factors, "weekday", "left")
        .select(*hours.columns, F.coalesce(baseline, F.lit(0.0)).alias("n_usual"))
    )


def forecast_volume(archive: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return hourly forecast and actual counts per expected world for the week after `cutoff`.

    The default cutoff holds out the archive's last week, so that the forecast can be evaluated.
    """
    cutoff = cutoff or date_span(archive)[1] - timedelta(days=FORECAST_DAYS)
    start = day_start(cutoff) + DAY
    volume = materialize(
        hourly_volume(archive.filter(F.col("world_id").isin(*EXPECTED_WORLDS)))
    )
    end = start if archive.isEmpty() else start + FORECAST_DAYS * DAY
    forecast_grid = build_world_hour_grid(archive.sparkSession, start, end)
    return (
        with_baseline_volume(forecast_grid, volume.filter(F.col("hour_start") < start))
        .join(volume, WORLD_HOUR_KEYS, "left")
        .selectExpr(
            *WORLD_HOUR_KEYS, "coalesce(n, 0) AS n_actual", "n_usual AS n_forecast"
        )
    )
