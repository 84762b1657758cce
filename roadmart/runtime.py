"""Job runtime helpers: working folders, caching and materialization of intermediates, and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadmart.sources.filesystem import Folder

ROWS_PER_ROW_GROUP = 100_000

# Halves the size of hex ids, which Spark's default codec does not compress.
HIGH_COMPRESSION_CODEC = "zstd"

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

# Per-session reference count of the active contexts that rely on the config set by `unsorted_writes`.
_unsorted_writes: Counter[JavaObject] = Counter()
_unsorted_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadmart-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/roadmart/{label}-{uuid.uuid4().hex}"


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that limits row group size, so highly compressed files can still be split across tasks."""
    return rows.write.format("parquet").option(
        "parquet.block.row.count.limit", ROWS_PER_ROW_GROUP
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so a task keeps one file open per partition instead of sorting its rows first.

    A task buffers at most one row group for each of `MAX_OPEN_FILES` partitions and falls back to sorting
    beyond that. The config is session-wide, so it is unset only when the last active context exits.
    A value already configured on the session is left unchanged.
    """
    java_session = spark._jsparkSession
    with _unsorted_writes_lock:
        owns_setting = (
            java_session in _unsorted_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            _unsorted_writes[java_session] += 1
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writes_lock:
                _unsorted_writes[java_session] -= 1
                if not _unsorted_writes[java_session]:
                    del _unsorted_writes[java_session]
                    spark.conf.unset(OPEN_FILES_SETTING)


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    parquet_writer(rows).save(folder, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder and read them back.

    This truncates the lineage and survives executor loss. Unlike with `checkpoint()`, downstream
    steps benefit from column pruning, and row counts are very cheap.
    """
    return _write_and_read(rows, new_work_folder(rows.sparkSession, "step"))


@contextmanager
def written_for_now(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like `written`, but delete the files on exit. Use for large intermediates read only within the context.

    `options` are passed to the Parquet writer.
    """
    parent, _, name = new_work_folder(rows.sparkSession, "step").rpartition("/")
    try:
        yield _write_and_read(rows, f"{parent}/{name}", **options)
    finally:
        Folder(rows.sparkSession, parent).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to memory and disk until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. A failure is raised only after all actions have finished."""
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *[future.result() for future in futures]]


def create_small_dataframe(
    spark: SparkSession, schema: str | StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from a few records, such as run reports. Keys not in the schema are ignored."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
