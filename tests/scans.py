"""Helpers for reading scan and shuffle metrics from executed queries."""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    size_bytes: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], object]
) -> ShuffleMetrics:
    """Run ``action`` and sum its shuffle writes, including jobs that stage intermediate results."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    row_count = sum(stage.shuffleWriteRecords() for stage in stages)
    return ShuffleMetrics(row_count, sum(stage.shuffleWriteBytes() for stage in stages))


def rows_scanned(collected: DataFrame) -> int:
    """Count the rows output by Parquet scans. The DataFrame must already have been collected."""
    return _sum_plan_metric(collected, "Scan parquet", "numOutputRows")


def count_shuffled_rows(collected: DataFrame) -> int:
    return _sum_plan_metric(collected, "Exchange", "shuffleRecordsWritten")


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    nodes = _walk_plan_nodes(df._jdf.queryExecution().executedPlan())
    return sum(
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().startswith(node_prefix)
    )


def _walk_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan_nodes(node.children().apply(i))
