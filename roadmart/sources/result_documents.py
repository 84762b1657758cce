"""Read and parse the JSON result documents produced by test runs."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.operators.columns import with_column_once

# Entries are first parsed as strings so that one malformed entry cannot invalidate the whole document.
DOCUMENT_SCHEMA = "struct<results: array<string>>"
TYPED_DOCUMENT_SCHEMA = "struct<results: array<variant>>"
RESULT_ENTRY_SCHEMA = (
    "struct<unique_id: string, status: string, execution_time: variant>"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Statuses that do not count as failures: `pass` for a passing test and `success` for a built model.
PASS_STATUS = "pass"
SUCCESS_STATUSES = (PASS_STATUS, "success")


def has_failed(status: Column) -> Column:
    """Return whether a status is a failure. A null status counts as a failure."""
    return ~status.isin(*SUCCESS_STATUSES).eqNullSafe(True)


def _variant_to_double(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's JSON files as reports, using the hash of each path as `report_id`."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        F.xxhash64("path").alias("report_id"),
        F.col("modificationTime").alias("reported_at"),
        F.col("content").cast("string").alias("body"),
    )


def parse_documents(reports_df: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `results`, or null unless it is a single JSON object with a `results` array."""
    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an array whose
    # second element is a random sentinel that the input cannot predict.
    body, sentinel = F.col("body"), uuid.uuid4().hex
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',{{"results": ["{sentinel}"]}}]'))
    # A string entry can only be mistaken for an object if it has escaped quotes, so few bodies are parsed twice.
    variants = F.when(
        body.contains("\\"),
        F.from_json(body, TYPED_DOCUMENT_SCHEMA, STRICT_JSON_OPTIONS),
    )["results"]
    parsed_df = reports_df.withColumns(
        {
            "body": F.from_json(
                wrapped_body, f"array<{DOCUMENT_SCHEMA}>", STRICT_JSON_OPTIONS
            ),
            "typed": variants,
        }
    )

    def parse_entry(entry: Column, position: Column) -> Column:
        is_string = F.schema_of_variant(F.get("typed", position)) == "STRING"
        return F.from_json(
            F.when(is_string, "{}").otherwise(entry),
            RESULT_ENTRY_SCHEMA,
            STRICT_JSON_OPTIONS,
        )

    entries = F.when(
        F.get(body, 1)["results"] == F.lit([sentinel]), F.get(body, 0)["results"]
    )
    typed_df = with_column_once(parsed_df, "typed", F.col("typed"))
    return with_column_once(
        typed_df, "results", F.transform(entries, parse_entry)
    ).drop("body", "typed")


def explode_results(documents_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per result, with `position`, `unique_id`, `status` and `seconds`."""
    entries_df = documents_df.select(
        "*", F.posexplode("results").alias("position", "entry")
    )
    seconds = _variant_to_double(F.col("entry.execution_time")).alias("seconds")
    return entries_df.select("*", "entry.unique_id", "entry.status", seconds).drop(
        "results", "entry"
    )
