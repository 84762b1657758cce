"""Schemas for input datasets and stored tables."""

# The nine required columns of every delivered file. Names must match exactly; order does not matter.
SOURCE_FIELDS = (
    "holiday",
    "temp",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
    "weather_description",
    "date_time",
    "traffic_volume",
)

FEED_ROWS_SCHEMA = (
    "file_id bigint, source_row_number bigint, station_id bigint, landed_at timestamp, "
    + ", ".join(f"{name} string" for name in SOURCE_FIELDS)
)

OBSERVATIONS_SCHEMA = """
    observation_id string, station_id bigint, observed_at timestamp_ntz, holiday string,
    temp_kelvin double, rain_1h double, snow_1h double, clouds_all int,
    weather_main string, weather_description string, traffic_volume int,
    source_row_number bigint, batch_id string, ingested_at timestamp
"""

WATERMARKS_SCHEMA = """
    feed_name string, station_id bigint, last_event_at timestamp_ntz, last_batch_id string,
    updated_at timestamp
"""

RUNS_SCHEMA = """
    batch_id string, feed_name string, station_id bigint, run_mode string,
    started_at timestamp, finished_at timestamp,
    source_rows bigint, window_rows bigint, accepted_rows bigint, rejected_rows bigint,
    rejection_rate decimal(10,6), start_at timestamp_ntz, end_at timestamp_ntz, status string
"""

# Check values include row counts, so the stored table needs enough precision for trillions.
CHECKS_SCHEMA = "batch_id string, check_name string, check_value decimal(24,6), threshold decimal(24,6), passed boolean"

CHECK_RECORDS_SCHEMA = """
    batch_id string, check_name string, check_value decimal(18,6), threshold decimal(18,6), passed boolean,
    recorded_at timestamp
"""

MANIFEST_SCHEMA = """
    file_id bigint, dataset string, provider string, source_url string, downloaded_at timestamp,
    archive_bytes bigint, archive_sha256 string, output_path string, output_bytes bigint, output_sha256 string
"""

ARCHIVES_SCHEMA = "file_id bigint, station_id bigint, source_url string, downloaded_at timestamp, content binary"

CSV_FILES_SCHEMA = (
    "file_id bigint, station_id bigint, output_path string, content string"
)

TEST_REPORTS_SCHEMA = "report_id bigint, reported_at timestamp, body string"
