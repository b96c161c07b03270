"""Helpers for collecting metrics from Spark physical plan operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from sendscope.sources.catalog import Namespace


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each matching operator, including subqueries."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for child_plans in (node.children(), node.subqueries()):
            for index in range(child_plans.size()):
                yield from walk(child_plans.apply(index))

    df.toArrow()
    nodes = walk(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return sum(collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten"))


@contextmanager
def shuffled_by_writes(table: str) -> Iterator[list[int]]:
    """Record the number of rows shuffled by each write to ``table``."""
    original_stage, counts = Namespace._stage, []

    def stage_spy(self, df, spec, swap):
        if spec.name == table:
            counts.append(count_shuffled_rows(df))
        return original_stage(self, df, spec, swap)

    with patch.object(Namespace, "_stage", stage_spy):
        yield counts
