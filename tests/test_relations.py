"""Relation checks count keys where they lie."""

from feelink.operators.relations import relation_audit
from tests.moved import exchanges, large_tables


def test_audit_moves_figures_not_keys(spark):
    keys = spark.createDataFrame(
        [(1, "a", 3, 1, False), (1, "b", 2, 0, True), (3, "c", 5, None, False)],
        "relation INT, key STRING, using_rows BIGINT, found BIGINT, failed BOOLEAN",
    )
    with large_tables(spark):
        audit = relation_audit(keys, 3)
        assert exchanges(audit, "using_rows") == 0
        assert sorted(map(tuple, audit.collect())) == [
            (1, 0, 2, 1, 1, 0, 2, False), (2, 0, 0, 0, 0, 0, 0, True), (3, 5, 0, 0, 0, 0, 0, True)
        ]
