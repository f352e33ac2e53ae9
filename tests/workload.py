"""Helpers for collecting per-operator row counts from a job's executed physical plans."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession


class PlanNode(NamedTuple):
    name: str
    rows: int
    partitions: int


def run_and_trace(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, list[PlanNode]]:
    """Run the job and return its result, along with the plan nodes for that result and every intermediate write."""
    nodes, df_class = [], type(spark.range(1))
    original_write = df_class.write

    def trace(df: DataFrame) -> DataFrame:
        query_execution = df._jdf.queryExecution()
        query_execution.toRdd().count()
        nodes.extend(_walk_plan(query_execution.executedPlan()))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write.fget(trace(df)))
        )
        return trace(job()), nodes


def get_shuffle_nodes(nodes: list[PlanNode]) -> list[PlanNode]:
    return [node for node in nodes if node.name == "Exchange"]


def _walk_plan(plan) -> Iterator[PlanNode]:
    name = plan.nodeName()
    if name == "Exchange":
        yield PlanNode(
            name,
            plan.metrics().apply("shuffleRecordsWritten").value(),
            plan.numPartitions(),
        )
    elif plan.metrics().contains("numOutputRows"):
        yield PlanNode(name, plan.metrics().apply("numOutputRows").value(), 0)
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
