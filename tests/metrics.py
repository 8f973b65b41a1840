"""Read runtime metrics from a query's executed plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_operator_metrics(
    executed_df: DataFrame, operator: str, metric: str
) -> list[int]:
    """Return `metric` for each plan node that reports it and whose name contains `operator`."""
    values = []
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif operator in name and node.metrics().contains(metric):
            values.append(node.metrics().apply(metric).value())
        nodes += [children.apply(n) for n in range(children.size())]
    return values
