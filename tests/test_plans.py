"""Physical plans: the core tables run without Python, scan the trips once and read only what they need."""

from __future__ import annotations

import pytest
from tripwise.operators import quality
from tripwise.operators.quality import dedupe, duplicate_row_report
from tripwise.schema import TRIP_COLUMNS
from tripwise.session import placed
from tripwise.sources.tables import trip_records, trips


def _plan(df) -> str:
    """The final adaptive plan after running ``df`` (its initial plan is cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_trips_move_once_to_be_grouped(spark, sf0001, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 1000)
    assert _plan(dedupe(trips(spark, sf0001))).count("Exchange ") == 1
    # the second one moves the sums of each file
    assert _plan(duplicate_row_report(trip_records(spark, sf0001))).count("Exchange ") == 2


def test_trip_with_very_many_copies_is_counted_before_it_moves(spark, sf0001, monkeypatch):
    lines = trips(spark, sf0001)
    lines = lines.unionByName(lines.limit(1).crossJoin(spark.range(700)).drop("id")).cache()
    records = lines.drop("batch")
    usual = [{tuple(r) for r in table.collect()} for table in (dedupe(lines), duplicate_row_report(records))]
    assert max(r[10] for r in usual[0]) > 700 and len(usual[0]) == lines.select(*TRIP_COLUMNS).distinct().count()
    monkeypatch.setattr(quality, "TASK_ROWS", 200)
    assert "Union" in _plan(dedupe(lines))
    assert [{tuple(r) for r in table.collect()} for table in (dedupe(lines), duplicate_row_report(records))] == usual


def test_placed_table_stays_where_it_is_in_joins(spark):
    rows = spark.range(1000).selectExpr("id % 10 as a", "id % 7 as b", "id")
    with placed(rows.repartition(16, "a", "b"), "placed", 16, "a", "b") as table:
        joined = table.join(rows.select("a", "b").distinct().hint("merge"), ["a", "b"])
        left, right = joined._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1].split("+- Sort")[:2]
        assert "Exchange" not in left and joined.count() == 1000
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("tripwise_")]
