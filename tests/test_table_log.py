"""Restart-safe writes: staged replaces, tagged commits, per-load jobs and stream appliers.

All inputs are small tables built here; locations live below the session's checkpoint folder.
"""

import datetime as dt

import pytest

from dimtrail.plans import incremental as inc
from dimtrail.sources.tables import (FEED_SCHEMA, TYPE2_SCHEMA, TYPE3_SCHEMA,
                                     TYPE4_CURRENT_SCHEMA, TYPE4_HISTORY_SCHEMA)
from tests.compare import assert_same_rows

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
T0 = dt.datetime(2024, 1, 1, 8, 0)


def feed(spark, rows):
    return spark.createDataFrame(
        [(k, n, a, s, d, T0) for k, n, a, s, d in rows], FEED_SCHEMA)


FEED_ROWS = [(1, "a1", "x1", 1, D1), (2, "b1", "y1", 2, D1), (1, "a2", "x2", 3, D2),
             (1, "a2", "x2", 3, D2), (None, "n", "m", 4, D2), (3, "c1", "z1", 5, D3),
             (1, "a3", "x3", 6, D3)]
STORED = [(1, "a0", "x0", dt.date(2020, 1, 1), None, True),
          (5, "e0", "w0", dt.date(2020, 1, 1), None, True)]


def expected_type2():
    return [(1, "a0", "x0", dt.date(2020, 1, 1), D1, False), (1, "a1", "x1", D1, D2, False),
            (1, "a2", "x2", D2, D3, False), (1, "a3", "x3", D3, None, True),
            (2, "b1", "y1", D1, None, True), (3, "c1", "z1", D3, None, True),
            (5, "e0", "w0", dt.date(2020, 1, 1), None, True), (None, "n", "m", D2, None, True)]


def test_replace_of_the_table_being_read(spark, work_dir):
    table = inc.type2_table(spark, f"{work_dir}/t")
    inc.create_table(table, spark.createDataFrame(STORED, TYPE2_SCHEMA))
    f = feed(spark, FEED_ROWS)
    out = inc.replace_with_merge(table, f, D1)
    assert out.count() == 4
    assert inc.replace_with_merge(table, f, D1).count() == 4  # rerun is a no-op
    assert len(table.current.commits()) == 2
    # Closed rows are appended, never rewritten: the settled part only grew.
    assert [c.mode for c in table.settled.commits()] == ["replace", "append"]


def test_uncommitted_output_is_invisible_and_restart_finishes(spark, work_dir):
    table = inc.type2_table(spark, f"{work_dir}/t")
    inc.create_table(table, spark.createDataFrame(STORED, TYPE2_SCHEMA))
    f = feed(spark, FEED_ROWS)
    assert inc.apply_loads_type2(table, f, stop_after=D1) == [D1]
    table.stage(spark.createDataFrame([(9, "junk", "junk", D2, None, True)], TYPE2_SCHEMA))
    assert table.read().where("Customer_id = 9").count() == 0
    assert inc.apply_loads_type2(table, f) == [D2, D3]
    assert_same_rows(table.read().collect(), expected_type2(), "restart")


def test_several_loads_per_commit_match_single_loads(spark, work_dir):
    table = inc.type2_table(spark, f"{work_dir}/t")
    inc.create_table(table, spark.createDataFrame(STORED, TYPE2_SCHEMA))
    f = feed(spark, FEED_ROWS)
    assert inc.apply_loads_type2(table, f, stop_after=D1, loads_per_commit=2) == [D1]
    assert inc.apply_loads_type2(table, f, loads_per_commit=2) == [D2, D3]
    assert {inc.load_tag(d) for d in (D1, D2, D3)} <= table.tags()
    assert_same_rows(table.read().collect(), expected_type2(), "grouped commits")


def test_type3_and_type4_load_jobs_match_backfills(spark, work_dir):
    from dimtrail.operators.type3 import type3_merge
    from dimtrail.operators.type4 import type4_parts
    from dimtrail.sources.feed import feed_batch
    from dimtrail.sources.tables import TYPE3_SCHEMA
    f = feed(spark, FEED_ROWS)
    all_rows = feed_batch(f, TYPE2_SCHEMA, ("Name", "Address"), ("Customer_id",),
                          order_by=("load_date", "seq"))
    stored3 = spark.createDataFrame([(1, "a0", "x0", None), (7, "g", "h", "i")], TYPE3_SCHEMA)
    t3 = inc.type3_table(spark, f"{work_dir}/t3")
    inc.create_table(t3, stored3)
    assert inc.apply_loads_type3(t3, f, stop_after=D2) == [D1, D2]
    assert inc.apply_loads_type3(t3, f, loads_per_commit=5) == [D3]
    assert_same_rows(t3.read().collect(),
                     type3_merge(stored3, all_rows, order_by=("load_date", "seq")).collect(), "t3")
    stored4 = spark.createDataFrame([(1, "a0", "x0"), (5, "e0", "w0")], TYPE4_CURRENT_SCHEMA)
    cur, hist = inc.type4_tables(spark, f"{work_dir}/c4", f"{work_dir}/h4")
    inc.create_table(cur, stored4)
    inc.create_table(hist, spark.createDataFrame([], TYPE4_HISTORY_SCHEMA))
    assert inc.apply_loads_type4(cur, hist, f) == [D1, D2, D3]
    p = type4_parts(stored4, all_rows, order_by=("load_date", "seq"), effective_col="load_date")
    assert_same_rows(cur.read().collect(), p.current().collect(), "t4 current")
    assert_same_rows(hist.read().collect(), p.history().collect(), "t4 history")
    assert [c.mode for c in hist.commits()] == ["replace", "append", "append", "append"]


def _land(spark, rows, landing):
    spark.createDataFrame([(k, n, a, s, d, T0) for k, n, a, s, d in rows], FEED_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(landing)
