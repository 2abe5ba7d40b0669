"""What a query moved between its tasks, read from the metrics of its executed plan."""

from __future__ import annotations


def shuffles(df) -> list[tuple[int, int]]:
    """Runs ``df`` and returns (rows written, partitions) of each shuffle; a reused one counts once."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    found = {}

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec") or name == "ReusedExchangeExec":
            return walk(node.child() if name == "ReusedExchangeExec" else node.plan())
        if name == "ShuffleExchangeExec":
            rows = node.metrics().apply("shuffleRecordsWritten").value()
            found[node.id()] = (rows, node.outputPartitioning().numPartitions())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(plan)
    return list(found.values())
