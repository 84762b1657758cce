"""Capture Spark input, shuffle, output and memory metrics for a block of test code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Total shuffle and output bytes, the highest peak execution memory of any stage (`held`), and rows read."""

    shuffled: int = 0
    written: int = 0
    held: int = 0
    rows_read: int = 0


def _iter_stages_newest_first(spark: SparkSession) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the stages run inside the block. They are populated on exit."""
    metrics = JobMetrics()
    last_stage_id = next(
        (stage.stageId() for stage in _iter_stages_newest_first(spark)), -1
    )
    yield metrics
    for stage in _iter_stages_newest_first(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.shuffled += stage.shuffleWriteBytes()
        metrics.rows_read += stage.inputRecords()
        metrics.written += stage.outputBytes()
        metrics.held = max(metrics.held, stage.peakExecutionMemory())
