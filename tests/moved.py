"""Which columns a query moves between tasks."""

from __future__ import annotations

from contextlib import contextmanager

FIXED = {"spark.sql.adaptive.enabled": "false"}
PLAIN = {**FIXED, "spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def _settings(spark, values: dict[str, str]):
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def fixed_plans(spark):
    """Plan from the sizes known beforehand only."""
    return _settings(spark, FIXED)


def large_tables(spark):
    """Plan as for tables of which none is small enough to be sent to every task."""
    return _settings(spark, PLAIN)


def exchanges(df, column: str, reused: bool = True) -> int:
    """How many exchanges of the query carry a column of this name, with or without those that read another one again."""

    def count(node) -> int:
        if not reused and "ReusedExchange" in node.nodeName():
            return 0
        children = node.children()
        below = sum(count(children.apply(i)) for i in range(children.size()))
        names = [node.output().apply(i).name() for i in range(node.output().size())]
        return below + ("Exchange" in node.nodeName() and column in names)

    return count(df._jdf.queryExecution().executedPlan())
