"""Markov chain forecast of each station's traffic state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.analysis.hourly import HOURS_PER_DAY, hourly_readings, station_hour_window
from roadmart.functions.times import hour_start
from roadmart.models.star import TRAFFIC_STATES, traffic_state

STATES = range(len(TRAFFIC_STATES))


def _one_hot_state(state: Column) -> Column:
    return F.array(*[(state == other).cast("double") for other in STATES])


def _transition_key(hour: Column, state: Column) -> Column:
    """Encode the hour of day and the origin state as a single integer key."""
    return F.pmod(hour, HOURS_PER_DAY) * len(STATES) + state


def estimate_transition_probabilities(raw_df: DataFrame) -> DataFrame:
    """Return each station's `last` reading and a map of up to 72 transition keys to next-state probabilities."""
    state = F.array_position(F.lit(list(TRAFFIC_STATES)), traffic_state()) - 1
    has_next_hour = F.lead("hour").over(station_hour_window()) == F.col("hour") + 1
    transition_probs = F.array(
        *[
            F.count_if(F.col("next") == next_state) / F.count("next")
            for next_state in STATES
        ]
    )
    transition_map = F.map_from_entries(F.collect_list(F.struct("origin", "shares")))
    return (
        hourly_readings(raw_df)
        .withColumn("state", state)
        .withColumn(
            "next", F.when(has_next_hour, F.lead("state").over(station_hour_window()))
        )
        .groupBy(
            "station_id", _transition_key(F.col("hour"), F.col("state")).alias("origin")
        )
        .agg(
            F.when(F.count("next") > 0, transition_probs).alias("shares"),
            F.max(F.struct("hour", "state")).alias("last"),
        )
        .groupBy("station_id")
        .agg(transition_map.alias("chances"), F.max("last").alias("last"))
    )


def traffic_state_outlook(raw_df: DataFrame, hours: int = 24) -> DataFrame:
    """Forecast the probability of each state for the hours after a station's last reading.

    A state with no observed transitions for a station and hour of day is assumed to persist.
    """

    def append_step(distributions: Column, hour: Column) -> Column:
        def add_transitions(next_probs: Column, state: Column) -> Column:
            state_prob = F.element_at(distributions, -1)[state]
            transition_probs = F.coalesce(
                F.try_element_at("chances", _transition_key(hour, state)),
                _one_hot_state(state),
            )
            return F.zip_with(
                next_probs, transition_probs, lambda acc, prob: acc + state_prob * prob
            )

        next_distribution = F.aggregate(
            F.lit(list(STATES)),
            F.array_repeat(F.lit(0.0), len(STATES)),
            add_transitions,
        )
        return F.concat(distributions, F.array(next_distribution))

    last_hour = F.col("last.hour")
    initial = F.array(_one_hot_state(F.col("last.state")))
    distributions = F.aggregate(
        F.sequence(last_hour, last_hour + (hours - 1)), initial, append_step
    )
    steps_df = estimate_transition_probabilities(raw_df).select(
        "station_id", "last", F.posexplode(distributions).alias("hours_ahead", "p")
    )
    return steps_df.filter(F.col("hours_ahead") > 0).select(
        "station_id",
        "hours_ahead",
        hour_start(last_hour + F.col("hours_ahead")).alias("hour_start"),
        *[
            F.col("p")[state].alias(f"p_{name}")
            for state, name in enumerate(TRAFFIC_STATES)
        ],
    )
