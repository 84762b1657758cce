"""Synthetic rows and files for the tests. Invalid values and corrupt files are intentional."""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadmart.sources.datasets import DATASETS
from roadmart.sources.schemas import SOURCE_FIELDS

MONDAY = datetime(2024, 1, 1)
DEFAULT_TIMESTAMP = datetime(2024, 2, 1, 5, tzinfo=UTC)
HEADER = ",".join(SOURCE_FIELDS)
NO_BREAK_SPACE = chr(0xA0)
BYTE_ORDER_MARK = chr(0xFEFF)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(18,6)": pa.decimal128(18, 6),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

WEATHER_LABELS = [
    ("Fair", "open sky"),
    ("FAIR", "Open Sky"),
    ("Cloudy", "wall-to-wall grey"),
    ("Showers", "on/off showers, 2nd band"),
    ("Föhn", "BRUME ÉPAISSE"),
    ("Murk", 'the "north\\south" split, ' * 80 + "北"),
]
VALID_FIELD_VALUES = [
    {"temp": "+2.805e2"},
    {"temp": "0"},
    {"temp": "330."},
    {"temp": "273.155"},
    {"rain_1h": ".5"},
    {"rain_1h": "7.5E3"},
    {"snow_1h": "\t0.25 "},
    {"clouds_all": "40.7"},
    {"traffic_volume": "3999.9"},
    {"traffic_volume": "1e4"},
    {"holiday": " NA "},
    {"holiday": f"Kite Day{NO_BREAK_SPACE}"},
    {"weather_main": " null"},
]
INVALID_FIELD_VALUES = [
    {"temp": "330.01"},
    {"temp": "-inf"},
    {"rain_1h": "1d"},
    {"rain_1h": "0x1p3"},
    {"snow_1h": " nan"},
    {"clouds_all": "100.5"},
    {"traffic_volume": "1,204"},
    {"traffic_volume": "1e30"},
    {"traffic_volume": None},
    {"weather_main": " \t"},
    {"weather_main": "N/A"},
    {"weather_description": "", "date_time": "soon"},
    {"date_time": "2024-02-30 08:00:00"},
    {"date_time": "2024-03-01 24:00:00"},
    {"date_time": "2024-03-01"},
]


def hours(count: float) -> timedelta:
    return timedelta(hours=count)


def make_feed_row(number: int = 0, at: datetime = MONDAY + hours(8), **changes) -> dict:
    """Build a valid feed row, with optional field overrides."""
    values = (
        "None",
        "280.0",
        "0.0",
        "0.0",
        "40",
        "Cloudy",
        "patchy cover",
        str(at),
        "4200",
    )
    metadata = {
        "file_id": 1,
        "source_row_number": number,
        "station_id": 7,
        "landed_at": DEFAULT_TIMESTAMP,
    }
    return metadata | dict(zip(SOURCE_FIELDS, values)) | changes


def observation(
    name: object, at: datetime = MONDAY + hours(8), volume: int = 4200, **changes
) -> dict:
    """Build a stored observation row, with optional field overrides."""
    return {
        "observation_id": str(name),
        "station_id": 7,
        "observed_at": at,
        "holiday": "",
        "temp_kelvin": 280.0,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 40,
        "weather_main": "Cloudy",
        "weather_description": "patchy cover",
        "traffic_volume": volume,
        "source_row_number": 0,
        "batch_id": "earlier",
        "ingested_at": DEFAULT_TIMESTAMP,
    } | changes


def make_csv_text(rows: list[dict], columns=SOURCE_FIELDS, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows([columns, *[[row.get(name) for name in columns] for row in rows]])
    return buffer.getvalue()


def make_zip(members: dict[str, bytes], compression: int = zipfile.ZIP_STORED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def make_csv_archive(text: str) -> bytes:
    return make_zip({"counts.csv.gz": gzip.compress(text.encode())})


def write_rows(path: Path, schema: str, rows: list[dict]) -> None:
    tokens = [token.rstrip(",") for token in schema.split()]
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in zip(tokens[::2], tokens[1::2])
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_datasets(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input datasets to a directory as Parquet. Omitted datasets are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DATASETS.items():
        write_rows(data_dir / f"{name}.parquet", schema, rows.get(name, []))
    return str(data_dir)


def make_edge_case_observations(rng: random.Random) -> list[dict]:
    """Generate observations covering three weeks around the start of daylight saving time, and a year boundary."""
    rows = []
    for station_id, start, num_hours, rows_per_hour in (
        (1, datetime(2023, 3, 1), 500, 2),
        (2, datetime(2023, 3, 1), 500, 1),
        (3, datetime(2023, 12, 18), 700, 1),
        (4, datetime(2023, 10, 25), 400, 1),
        (5, datetime(1969, 12, 31), 48, 1),
        (-6, datetime(2023, 5, 1), 1, 1),
        (8, datetime(2023, 6, 5), 360, 1),
    ):
        outage_hours = set(range(30, 36)) | set(range(60, 67)) | {90}
        for hour in (
            hour
            for hour in range(num_hours)
            if hour not in outage_hours
            for _ in range(rows_per_hour)
        ):
            at = start + hours(hour) + timedelta(minutes=rng.choice([0, 0, 30, 59]))
            baseline = (
                600
                + 4200 * (7 + station_id % 4 <= at.hour <= 10 + 2 * (station_id % 4))
                + rng.randrange(600)
            )
            volume = (
                0
                if station_id == 8
                else (
                    4000
                    if 100 <= hour < 105
                    else rng.choice([baseline] * 40 + [0, 10_000])
                )
            )
            main, description = rng.choice(WEATHER_LABELS)
            rows.append(
                observation(
                    f"{rng.getrandbits(128):032x}",
                    at,
                    volume,
                    station_id=station_id,
                    holiday=(
                        rng.choice([None, "", ""])
                        if hour != 120
                        else rng.choice(["Kite Day", "kite day"])
                    ),
                    temp_kelvin=rng.choice(
                        [273.155, 273.145, 272.75, 273.05, 280.0, 280.0, 330.0, 0.0]
                    ),
                    rain_1h=rng.choice([0.0] * 6 + [0.5, 300.0, 300.5, float("inf")]),
                    snow_1h=0.3 if station_id == 2 else rng.choice([0.0, 0.0, 1.0]),
                    clouds_all=33 if station_id == 4 else rng.randrange(101),
                    weather_main=main,
                    weather_description=description,
                    source_row_number=rng.randrange(3),
                    batch_id=f"b{rng.randrange(12)}",
                    ingested_at=DEFAULT_TIMESTAMP - hours(rng.randrange(3)),
                )
            )
    return rows


def make_edge_case_staged_rows(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    """Generate inserts and updates, some metadata-only, with ingestion times before, at and after the stored ones."""
    new_rows = [
        observation(f"new-{index}", datetime(2024, 2, 2) + hours(index), station_id=9)
        for index in range(20)
    ]
    new_rows += [
        observation("pipe-1", weather_main="a|b", weather_description="c"),
        observation("pipe-2", weather_main="A", weather_description="b|c"),
    ]
    changes = [
        {},
        {"traffic_volume": 1},
        {"observed_at": datetime(2022, 7, 3, 3)},
        {"holiday": None},
        {"weather_main": "Haar"},
        {"station_id": 11},
    ]
    rows = []
    for row in (
        rng.sample(raw_rows, 150)
        + [row for row in raw_rows if row["traffic_volume"] == 10_000]
        + new_rows
    ):
        for offset in rng.sample(range(-1, 4), rng.randint(1, 3)):
            change = (
                {} if row["observation_id"].startswith("pipe") else rng.choice(changes)
            )
            metadata = {
                "batch_id": f"s{offset}{rng.choice('ab')}",
                "ingested_at": DEFAULT_TIMESTAMP + hours(offset),
            }
            rows.append(row | change | metadata | {"source_row_number": 100 + offset})
    return list(
        {(row["observation_id"], row["ingested_at"]): row for row in rows}.values()
    )


def make_edge_case_feed(rng: random.Random) -> list[dict]:
    """Generate on-time, late and duplicate files with unusual value formats and a rejection rate low enough to pass."""
    rows = []
    invalid_values = iter(INVALID_FIELD_VALUES)
    for file_id in range(60):
        station_id = rng.choice([1, 1, 2, 3, 9, 12])
        start = datetime(2024, 1, 20) + hours(40 * file_id)
        landed_at = (start + hours(rng.choice([48, 48, 48, 88, 400]))).replace(
            tzinfo=UTC
        )
        row_count = (
            100 if file_id == 3 else 101 if file_id == 7 else rng.choice([30, 60, 150])
        )
        for index in range(row_count):
            main, description = rng.choice(WEATHER_LABELS)
            row = make_feed_row(
                index,
                start + timedelta(minutes=20 * (index - index // 9)),
                file_id=file_id,
                station_id=station_id,
                landed_at=landed_at,
                weather_main=main,
                weather_description=description,
                rain_1h="1.5" if main == "Showers" else "0",
                traffic_volume=str(rng.randrange(0, 6000, 500)),
            )
            changes = (
                next(invalid_values, {})
                if index == 5 and file_id % 4 == 3
                else rng.choice(VALID_FIELD_VALUES + [{}] * 30)
            )
            rows.append(row | changes)
    redelivered_rows = [row | {"file_id": 1000} for row in rows if row["file_id"] == 10]
    invalid_rows = [
        make_feed_row(index, file_id=1001, station_id=13, temp="mild")
        for index in range(2)
    ]
    return rows + redelivered_rows + invalid_rows


def make_edge_case_logs(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate run and check logs with rapid retries, duplicates, ties and checks at both two-minute window bounds."""
    runs, checks = {}, {}
    month_end = datetime(2024, 1, 31, 23, 56, tzinfo=UTC)
    for _ in range(90):
        batch_id = rng.choice(["b0"] * 8 + [f"b{index}" for index in range(3, 18)])
        finished_at = month_end + timedelta(seconds=20 * rng.randrange(24))
        runs[batch_id, finished_at] = {
            "batch_id": batch_id,
            "feed_name": "north",
            "station_id": int(batch_id[1:]) % 5,
            "run_mode": "incremental",
            "started_at": month_end,
            "finished_at": finished_at,
            "source_rows": 200,
            "window_rows": 128,
            "accepted_rows": rng.randrange(128),
            "rejected_rows": 1,
            "rejection_rate": Decimal("0.007812"),
            "start_at": rng.choice([None, MONDAY]),
            "end_at": None,
            "status": rng.choice(["success", "success", "failed", "SUCCESS"]),
        }
    for _ in range(260):
        batch_id = rng.choice(["b0"] * 8 + [f"b{index}" for index in range(5, 22)])
        check_name = rng.choice(["rate", "rows", "ids", "Rate"])
        recorded_at = month_end + timedelta(
            seconds=20 * rng.randrange(30), microseconds=rng.choice([0, 0, 1, -1])
        )
        checks[batch_id, check_name, recorded_at] = {
            "batch_id": batch_id,
            "check_name": check_name,
            "check_value": Decimal(rng.randrange(9)),
            "threshold": rng.choice([None, Decimal("0.01")]),
            "passed": rng.random() < 0.7,
            "recorded_at": recorded_at,
        }
    runs = list(runs.values())
    checks = list(checks.values())
    return runs + runs[:10], checks + checks[:30]


def make_edge_case_csv_texts(feed_rows: list[dict]) -> list[str]:
    """Build CSV texts with varied headers, column order, quoting, line endings and byte order marks."""
    standard_csv = make_csv_text(feed_rows[:150])
    return [
        standard_csv,
        standard_csv,
        BYTE_ORDER_MARK
        + make_csv_text(feed_rows[150:400], SOURCE_FIELDS[::-1], lineterminator="\r\n"),
        "\n \t\n"
        + make_csv_text(feed_rows[400:500], quoting=csv.QUOTE_ALL)
        .replace("\n", "\n\n", 7)
        .rstrip("\n"),
        make_csv_text(
            feed_rows[500:600], ("note, long", *SOURCE_FIELDS, "", "zone", "zone")
        ),
        f"{HEADER},temp\nNA,280,0,0,5,Fair,open sky,2024-03-10 02:30:00,12,999,surplus\n,281\n",
        make_csv_text(feed_rows[:5]).replace("holiday,temp", "Holiday, temp"),
        HEADER,
        "",
        BYTE_ORDER_MARK + " \r\n",
    ]


def make_edge_case_files(texts: list[str]) -> dict[str, list[dict]]:
    """Build valid and corrupt archives, plus existing CSV files and manifest records that may match them."""
    gzipped = gzip.compress(texts[0].encode())
    contents = [make_csv_archive(text) for text in texts] + [
        make_zip(
            {
                "about.txt": b"notes",
                "export/B.CSV.GZ": gzipped,
                "a.csv.gz": b"never read",
            },
            zipfile.ZIP_DEFLATED,
        ),
        make_zip({"counts.csv.gz.tmp": gzipped}),
        make_zip({"counts.csv.gz": gzipped[:-9]}),
        make_zip({"counts.csv.gz": b"not gzip"}),
        make_csv_archive(texts[0])[:-30],
        make_zip({}),
        b"",
    ]
    archives = [
        {
            "file_id": file_id,
            "station_id": file_id % 3,
            "source_url": f"https://roads.invalid/{file_id}.zip",
            "downloaded_at": DEFAULT_TIMESTAMP,
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    existing_texts = dict(enumerate(texts)) | {12: texts[2], 14: texts[3], 99: texts[0]}
    csv_files = [
        {
            "file_id": file_id,
            "station_id": file_id % 2,
            "output_path": "../same.csv",
            "content": text,
        }
        for file_id, text in existing_texts.items()
        if file_id != 4
    ]
    manifest_texts = existing_texts | {
        1: texts[0].replace("280", "281"),
        14: "",
        50: "",
    }
    manifest = [
        {
            "file_id": file_id,
            "archive_bytes": None if file_id == 0 else 5,
            "archive_sha256": "0" * 64,
            "output_bytes": None if file_id == 5 else len(text.encode()),
            "output_sha256": (
                None if file_id == 3 else hashlib.sha256(text.encode()).hexdigest()
            ),
        }
        for file_id, text in manifest_texts.items()
        if file_id != 6
    ]
    return {
        "source_archives": archives,
        "csv_files": csv_files,
        "file_manifests": manifest,
    }


def make_edge_case_reports(rng: random.Random) -> list[dict]:
    """Generate valid and malformed JSON test reports."""

    def make_result(name: str) -> dict:
        status = rng.choice(
            ["pass"] * 3 + ["fail"] * 5 + ["success", "warn", "PASS", None]
        )
        return {
            "unique_id": name,
            "status": status,
            "execution_time": rng.choice([0.04591, 2, 1e-7, None, "3", True]),
        }

    names = ["test.roads.filled_Id.1"] * 4 + [
        "test.b",
        "test..x",
        "model.roads.m",
        "smoke_check",
        None,
    ]
    bodies = [
        json.dumps(
            {"results": list(map(make_result, names))}, indent=rng.choice([None, 2])
        )
        for _ in range(30)
    ]
    bodies += [
        None,
        "",
        "{}",
        "null",
        '{"results": []}',
        '{"results": null}',
        '{"results": {"status": "pass"}}',
        '[{"results": []}]',
        '{"results": []} and more',
        "{'results': []}",
        bodies[0][:-1],
        bodies[1][:70],
        '{"results": [1, null, [], {}, {"status": "pass"}], "later": {"results": 1}}',
        '{"results": [{"unique_id": "test.always.broken", "status": "error"}]}',
    ]
    return [
        {
            "report_id": report_id,
            "reported_at": DEFAULT_TIMESTAMP + hours(rng.randrange(12)),
            "body": body,
        }
        for report_id, body in enumerate(bodies)
    ]


def make_edge_case_datasets(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_rows = make_edge_case_observations(rng)
    feed_rows = make_edge_case_feed(rng)
    runs, checks = make_edge_case_logs(rng)
    watermarks = [
        ("network", None, datetime(2024, 1, 31, 23)),
        ("spare", None, None),
        ("b-one", 1, datetime(2024, 1, 1)),
        ("a-one", 1, datetime(2024, 3, 11, 2, 20)),
        ("two", 2, None),
        ("three", 3, datetime(2030, 1, 1)),
        ("idle", 40, None),
    ]
    return {
        "raw_observations": raw_rows,
        "staged_observations": make_edge_case_staged_rows(rng, raw_rows),
        "feed_rows": feed_rows,
        "load_marks": [
            {
                "feed_name": name,
                "station_id": station_id,
                "last_event_at": watermark,
                "last_batch_id": watermark and "old",
                "updated_at": DEFAULT_TIMESTAMP,
            }
            for name, station_id, watermark in watermarks
        ],
        "run_records": runs,
        "check_records": checks,
        "test_reports": make_edge_case_reports(rng),
        **make_edge_case_files(make_edge_case_csv_texts(feed_rows)),
    }
