"""Collect shuffle and join metrics from the executed plans of an operator's steps."""

from collections import Counter
from types import ModuleType

import pytest
from pyspark.sql import DataFrame

from roadlake.llm.tables import stored


def measure_query_metrics(df: DataFrame) -> Counter:
    """Execute the query and return its total ``shuffled_bytes`` and ``joined_rows``."""
    execution = df._jdf.queryExecution()
    metrics = Counter()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            metrics["shuffled_bytes"] += node.metrics().apply("dataSize").value()
        elif "Join" in name:
            metrics["joined_rows"] += node.metrics().apply("numOutputRows").value()
    return metrics


def track_step_metrics(
    monkeypatch: pytest.MonkeyPatch, operator: ModuleType
) -> list[Counter]:
    """Patch the operator's ``stored`` so each call appends its metrics to the returned list."""
    step_metrics = []

    def measure_and_store(df: DataFrame) -> DataFrame:
        step_metrics.append(measure_query_metrics(df))
        return stored(df)

    monkeypatch.setattr(operator, "stored", measure_and_store)
    return step_metrics
