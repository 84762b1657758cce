"""Each station's readings as an hourly series.

Every analysis here first reduces the raw rows to one per station and clock hour, in an aggregate
that combines before the shuffle. The windows that follow thus see at most 8,784 rows per station and
year, however many raw rows the station has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadmart.functions.times import to_epoch_hour, hour_start
from roadmart.models.star import is_heavy
from roadmart.operators.sequences import assign_run_ids

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

MIN_STUCK_HOURS = 4
MIN_PLAUSIBLE_KELVIN = 200
MAX_PLAUSIBLE_RAIN = 300


def station_hour_window() -> WindowSpec:
    """A station's hours in order."""
    return Window.partitionBy("station_id").orderBy("hour")


def _latest_reading_agg(*columns: str) -> Column:
    order = F.struct("ingested_at", "source_row_number", "observation_id")
    return F.max_by(F.struct(*columns), order).alias("current")


def _aggregate_by_hour(raw: DataFrame, *aggregates: Column) -> DataFrame:
    return raw.groupBy("station_id", to_epoch_hour("observed_at").alias("hour")).agg(
        *aggregates
    )


def _hour_range_aggs() -> list[Column]:
    return [
        hour_start(F.min("hour")).alias("first_hour"),
        hour_start(F.max("hour")).alias("last_hour"),
    ]


def hourly_readings(raw: DataFrame, *columns: str) -> DataFrame:
    """Per station and numbered `hour`, the volume and `columns` of the row that was loaded last."""
    return _aggregate_by_hour(
        raw, _latest_reading_agg("traffic_volume", *columns)
    ).select("station_id", "hour", "current.*")


def current_readings(raw: DataFrame) -> DataFrame:
    """The current reading of each station's hour, and what the hour's other rows say."""
    hours = _aggregate_by_hour(
        raw,
        _latest_reading_agg("observation_id", "traffic_volume"),
        F.count("*").alias("row_count"),
        (F.min("traffic_volume") != F.max("traffic_volume")).alias("conflicting"),
        F.concat_ws(",", F.sort_array(F.collect_set(F.lower("weather_main")))).alias(
            "weather_classes"
        ),
    )
    start = hour_start("hour").alias("hour_start")
    return hours.select(
        "station_id", start, "current.*", "row_count", "conflicting", "weather_classes"
    )


def compute_station_coverage(raw: DataFrame) -> DataFrame:
    """How many hours of each station's period have a reading, and how long its outages are."""
    gap = F.coalesce(
        F.col("hour") - F.lag("hour").over(station_hour_window()) - 1, F.lit(0)
    )
    hours = _aggregate_by_hour(raw, F.count("*").alias("rows")).withColumn("gap", gap)
    return hours.groupBy("station_id").agg(
        F.sum("rows").alias("observation_count"),
        *_hour_range_aggs(),
        F.count("*").alias("observed_hours"),
        F.sum("gap").alias("missing_hours"),
        F.count_if(F.col("gap") > 0).alias("gap_count"),
        F.max("gap").alias("longest_gap_hours"),
    )


def hourly_gap_fill(raw: DataFrame, longest_gap: int = 6) -> DataFrame:
    """The series with outages of up to `longest_gap` hours filled in along a straight line."""
    volume = F.col("traffic_volume")
    step = F.col("step")
    span = F.col("span")
    ahead = hourly_readings(raw).withColumns(
        {
            "span": F.lead("hour").over(station_hour_window()) - F.col("hour"),
            "rise": F.lead(volume).over(station_hour_window()) - volume,
        }
    )
    steps = F.sequence(F.lit(0), F.when(span <= longest_gap + 1, span - 1).otherwise(0))
    return ahead.withColumn("step", F.explode(steps)).select(
        "station_id",
        hour_start(F.col("hour") + step).alias("hour_start"),
        (volume + F.when(step > 0, F.col("rise") * step / span).otherwise(0.0)).alias(
            "volume"
        ),
        (step > 0).alias("filled"),
    )


def congestion_episodes(raw: DataFrame) -> DataFrame:
    """Each station's unbroken spells of heavy hours."""
    heavy = assign_run_ids(
        hourly_readings(raw).filter(is_heavy()), ["station_id"], "hour"
    )
    episodes = heavy.groupBy("station_id", "run").agg(
        *_hour_range_aggs(),
        F.count("*").alias("hours"),
        F.sum("traffic_volume").alias("total_volume"),
        F.max("traffic_volume").alias("peak_volume"),
    )
    return episodes.drop("run")


def rolling_volume(raw: DataFrame) -> DataFrame:
    """Each reading with its trailing daily and weekly mean and the reading a week before."""

    def up_to(hours_back: int) -> WindowSpec:
        return station_hour_window().rangeBetween(
            Window.unboundedPreceding, -hours_back
        )

    def trailing(aggregate: Column, hours: int) -> Column:
        # A difference of running totals; a sliding frame would add up all its rows for every row.
        return aggregate.over(up_to(0)) - F.coalesce(
            aggregate.over(up_to(hours)), F.lit(0)
        )

    total = F.sum("traffic_volume")
    count = F.count("*")
    week_ago = up_to(HOURS_PER_WEEK)
    on_the_hour = F.max("hour").over(week_ago) == F.col("hour") - HOURS_PER_WEEK
    return hourly_readings(raw).select(
        "station_id",
        hour_start("hour").alias("hour_start"),
        "traffic_volume",
        (trailing(total, HOURS_PER_DAY) / trailing(count, HOURS_PER_DAY)).alias(
            "avg_24h"
        ),
        (trailing(total, HOURS_PER_WEEK) / trailing(count, HOURS_PER_WEEK)).alias(
            "avg_168h"
        ),
        trailing(count, HOURS_PER_WEEK).alias("hours_168h"),
        F.when(on_the_hour, F.last("traffic_volume").over(week_ago)).alias(
            "volume_week_before"
        ),
    )


def station_peak_hours(raw: DataFrame, hours: int = 30) -> DataFrame:
    """Each station's busiest hours of each year, with their share of their day's traffic."""
    volume = F.col("traffic_volume")
    year = ["station_id", "year_number"]
    busiest_first = Window.partitionBy(year).orderBy(volume.desc(), "hour")
    day = Window.partitionBy(*year, F.to_date("hour_start"))
    return (
        hourly_readings(raw)
        .withColumn("hour_start", hour_start("hour"))
        .withColumn("year_number", F.year("hour_start"))
        .repartition(*year)
        .withColumn("share_of_day", F.try_divide(volume, F.sum(volume).over(day)))
        .withColumn("peak_rank", F.row_number().over(busiest_first))
        .filter(F.col("peak_rank") <= hours)
        .select(*year, "peak_rank", "hour_start", "traffic_volume", "share_of_day")
    )


def sensor_faults(raw: DataFrame) -> DataFrame:
    """Spells of stuck counters, dead thermometers and absurd rain, all of which pass validation."""
    symptoms = F.array(
        F.lit("stuck_counter"),
        F.when(F.col("temp_kelvin") < MIN_PLAUSIBLE_KELVIN, "dead_thermometer"),
        F.when(F.col("rain_1h") > MAX_PLAUSIBLE_RAIN, "absurd_rain"),
    )
    stuck = F.col("fault") == "stuck_counter"
    spell = ["station_id", "fault", "stuck_at"]
    suspects = (
        hourly_readings(raw, "temp_kelvin", "rain_1h")
        .withColumn("fault", F.explode(symptoms))
        .filter(F.col("fault").isNotNull())
        .withColumn("stuck_at", F.when(stuck, F.col("traffic_volume")))
    )
    return (
        assign_run_ids(suspects, spell, "hour")
        .groupBy(*spell, "run")
        .agg(*_hour_range_aggs(), F.count("*").alias("hours"))
        .filter(~stuck | (F.col("hours") >= MIN_STUCK_HOURS))
        .drop("stuck_at", "run")
    )
