"""Physical plans stay JVM-side and parallel: no Python evaluation, no cartesian products,
no windows over a single partition, and filters and column pruning reach the scans."""

import inspect as pyinspect
import re

import pytest

from dimtrail.plans import inspect, loads, replay

JOBS = [fn for mod in (loads, inspect, replay)
        for name, fn in sorted(vars(mod).items())
        if pyinspect.isfunction(fn) and fn.__module__ == mod.__name__
        and not name.startswith("_")
        and list(pyinspect.signature(fn).parameters)[:2] == ["spark", "folder"]]

# A one-row total joined to per-key counts is the only nested-loop join.
ONE_ROW_CROSS = {"feed_heavy_keys"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JOBS, ids=[f.__name__ for f in JOBS])
def test_plan_shape(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    if fn.__name__ not in ONE_ROW_CROSS:
        assert "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"Window \[.*?\], \[\], \[", plan), "window without partitioning"


def test_load_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(loads.next_type2_table(spark, sf001))
    feed_scans = [l for l in plan.splitlines() if "customer_updates.parquet" in l]
    assert feed_scans
    for line in feed_scans:
        assert "EqualTo(load_date,2024-02-01)" in line
        assert "changed_at" not in line.split("ReadSchema")[1]
    stored_scans = [l for l in plan.splitlines() if "customer_scd2.parquet" in l]
    assert any("EqualNullSafe(Is_current,true)" in l for l in stored_scans)


def _shuffles_above(plan: str, scanned: str, column: str) -> list[int]:
    """For each scan of a table that reads ``column``, how many shuffles its rows pass."""
    above, found = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*(0123456789)"))
        above = [(d, text) for d, text in above if d < depth]
        if f"{scanned}.parquet" in line and column in line.split("ReadSchema")[1]:
            found.append(sum("Exchange hashpartitioning" in text for _, text in above))
        above.append((depth, line))
    return found


def test_type3_merge_looks_at_stored_rows_once(spark, sf001):
    plan = plan_text(replay.type3_after_all_loads(spark, sf001))
    assert plan.count("customer_scd3.parquet") == 1


def test_names_and_addresses_of_a_feed_are_shuffled_once(spark, sf001):
    shuffles = _shuffles_above(plan_text(replay.type2_after_all_loads(spark, sf001)),
                               "customer_updates", "Address")
    assert shuffles and max(shuffles) == 1
