"""Loader and model audits: data profiling, reconciliation, referential integrity and batch lineage."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions.parsing import coerce_numeric, coerce_timestamp
from roadmart.functions.text import to_string_or_empty, clean_text
from roadmart.models import star
from roadmart.models.feed import MEASURE_FIELDS, PARSED_NAMES, VALID_RANGES
from roadmart.operators.declared_tests import find_orphan_rows
from roadmart.operators.gate import BATCH_CHECKS, SUCCESS
from roadmart.runtime import create_small_dataframe
from roadmart.sources.schemas import SOURCE_FIELDS

FIELD_STATES = ("missing", "unparsable", "out_of_range", "valid")
LOAD_METADATA_COLUMNS = ("batch_id", "ingested_at")


def _classify_field_values(field_values: DataFrame) -> DataFrame:
    """Add the validation `state` of each field's `text` and, if valid, its parsed `number`, `time` or `label`."""
    text, field_index = F.col("text"), F.col("place")
    ranges = {
        SOURCE_FIELDS.index(field): VALID_RANGES[PARSED_NAMES.get(field, field)]
        for field in MEASURE_FIELDS
    }
    is_measure = field_index.isin(*ranges)
    is_time = field_index == SOURCE_FIELDS.index("date_time")
    parsed_cols = {
        "number": F.when(is_measure, coerce_numeric(text)),
        "time": F.when(is_time, coerce_timestamp(text)),
        "label": F.when(~is_measure & ~is_time, clean_text(text)),
    }
    is_out_of_range = reduce(
        or_,
        [
            (field_index == i) & ~F.col("number").between(*bounds)
            for i, bounds in ranges.items()
        ],
    )
    missing, unparsable, out_of_range, valid = FIELD_STATES
    state = (
        F.when(to_string_or_empty(clean_text(text)) == "", missing)
        .when(reduce(and_, map(F.isnull, parsed_cols)), unparsable)
        .when(is_out_of_range, out_of_range)
        .otherwise(valid)
    )
    classified = field_values.withColumns(parsed_cols).withColumn("state", state)
    return classified.withColumns(
        {name: F.when(F.col("state") == valid, F.col(name)) for name in parsed_cols}
    )


def profile_feed_columns(feed: DataFrame) -> DataFrame:
    """Count the missing, unparsable, out-of-range and valid values of each source field.

    A single scan counts each field's distinct raw values, so only distinct values are parsed.
    """
    value_counts = (
        feed.select(F.posexplode(F.array(*SOURCE_FIELDS)).alias("place", "text"))
        .groupBy("place", "text")
        .count()
    )
    state = F.col("state")
    count_aggs = {
        f"{name}_rows": F.sum(F.when(state == name, F.col("rows")))
        for name in FIELD_STATES
    }
    count_aggs["distinct_values"] = F.count_if(state == "valid")
    range_aggs = {"min_value": F.min("number"), "max_value": F.max("number")}
    profile = (
        _classify_field_values(value_counts)
        .groupBy("place", "state", "number", "time", "label")
        .agg(F.sum("count").alias("rows"))
        .groupBy("place")
        .agg(
            *[
                aggregate.alias(name)
                for name, aggregate in (count_aggs | range_aggs).items()
            ]
        )
    )
    field_rows = [
        {"place": field_index, "field": field}
        for field_index, field in enumerate(SOURCE_FIELDS)
    ]
    fields = create_small_dataframe(
        feed.sparkSession, "place int, field string", field_rows
    )
    # Safe to broadcast: the profile has at most one row per source field.
    return (
        fields.join(F.broadcast(profile), "place", "left")
        .drop("place")
        .fillna(0, list(count_aggs))
    )


def reconcile_facts(rebuilt: DataFrame, incremental: DataFrame) -> DataFrame:
    """Return rebuilt fact rows that are missing from the incremental table or differ in values or load metadata."""
    values = F.struct(
        *[
            name
            for name in star.FACT_COLUMNS
            if name not in ("observation_id", *LOAD_METADATA_COLUMNS)
        ]
    )
    load_metadata = F.struct(*LOAD_METADATA_COLUMNS)
    other = incremental.select(
        "observation_id",
        values.alias("other_values"),
        load_metadata.alias("other_stamp"),
    )
    difference = (
        F.when(F.col("other_values").isNull(), "missing")
        .when(~values.eqNullSafe(F.col("other_values")), "values")
        .when(~load_metadata.eqNullSafe(F.col("other_stamp")), "stamp")
    )
    compared = rebuilt.join(other, "observation_id", "left").select(
        "observation_id",
        difference.alias("difference"),
        "station_id",
        "observed_at",
        F.col("traffic_volume").alias("rebuilt_volume"),
        F.col("other_values.traffic_volume").alias("incremental_volume"),
    )
    return compared.filter(F.col("difference").isNotNull())


def find_orphan_keys(
    facts: DataFrame, dim_date: DataFrame, dim_weather: DataFrame
) -> DataFrame:
    """Return foreign key violations, one row per fact row and unmatched dimension."""

    def find_orphans(
        dimension_name: str, dimension: DataFrame, foreign_key: str, primary_key: str
    ) -> DataFrame:
        return find_orphan_rows(facts, foreign_key, dimension, primary_key).select(
            "observation_id",
            F.lit(dimension_name).alias("dimension"),
            F.col(foreign_key).cast("string").alias("missing_key"),
        )

    date_orphans = find_orphans(star.DIM_DATE, dim_date, "observation_date", "date_key")
    return date_orphans.unionByName(
        find_orphans(star.DIM_WEATHER, dim_weather, "weather_key", "weather_key")
    )


def audit_batch_lineage(
    raw: DataFrame, run_log: DataFrame, check_log: DataFrame
) -> DataFrame:
    """Count each batch's stored rows, attempts and checks, and report the first lineage issue found."""
    succeeded_at = F.when(F.col("status") == SUCCESS, F.col("finished_at"))
    batch_summaries = [
        raw.groupBy("batch_id").agg(F.count("*").alias("stored_rows")),
        run_log.groupBy("batch_id").agg(
            F.count_distinct("finished_at").alias("attempts"),
            F.min_by("accepted_rows", succeeded_at).alias("accepted_rows"),
        ),
        check_log.groupBy("batch_id").agg(
            F.count_distinct("check_name").alias("checks")
        ),
    ]
    count_cols = ["stored_rows", "attempts", "checks"]
    never_succeeded = F.col("accepted_rows").isNull()
    finding = (
        F.when(never_succeeded & (F.col("stored_rows") > 0), "rows_without_run")
        .when(F.col("attempts") == 0, "checks_without_run")
        .when(never_succeeded, "never_succeeded")
        .when(F.col("checks") < len(BATCH_CHECKS), "checks_missing")
        .otherwise("ok")
    )
    batches = reduce(
        lambda left, right: left.join(right, "batch_id", "full"), batch_summaries
    ).fillna(0, count_cols)
    return batches.select(
        "batch_id", *count_cols, "accepted_rows", finding.alias("finding")
    )
