"""Declared schemas with renamed and enumerated columns, and the candidates stored for a literal search."""

from __future__ import annotations

import pytest

from feelink.operators import changes
from feelink.plans import jobs
from feelink.schemas import ddl


def test_unknown_enumeration_name_fails(spark):
    target = ddl("kind INT")
    known = spark.createDataFrame([("SAVE",), (None,)], "Action STRING")
    rows = changes.conform_schema(known, target, {"kind": "action"}, enums={"kind": {"Save": 1}})
    assert sorted(r.kind for r in rows.collect()) == [0, 1]
    unknown = spark.createDataFrame([("merge",)], "Action STRING")
    with pytest.raises(Exception, match="unknown enumeration name: merge"):
        changes.conform_schema(unknown, target, {"kind": "action"}, enums={"kind": {"Save": 1}}).collect()


def test_literal_candidates_match_their_counts(spark, odd_dir):
    unresolved = jobs.match_diagnostics_literal(spark, odd_dir).select("site_name", "candidate_count").distinct().collect()
    stored = jobs.stored_literal_candidates(spark, odd_dir).groupBy("site_name").count().collect()
    assert {r.site_name: r.candidate_count for r in unresolved if r.candidate_count} == {r[0]: r[1] for r in stored}
