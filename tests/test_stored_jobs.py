"""Jobs that keep tables in parts, numbered, counted, sketched or free of erased customers."""

import datetime as dt
import os

import pytest
from dimtrail.plans import incremental as inc
from dimtrail.plans import parts, replay
from dimtrail.sources.tables import ( CustomerTables)
from dimtrail.streaming.apply import feed_stream, run_stream
from dimtrail.streaming.daily_counts import DailyCounter, each_delivery_once
from tests.compare import assert_same_rows, duck_rows, sql_file

LOAD = dt.date(2024, 2, 1)


def test_version_numbers_last_and_have_no_gaps(spark, sf001, work_dir):
    t = CustomerTables(spark, sf001)
    feed = t.updates.where("load_date <= '2024-01-08'")
    table = inc.numbered_type2_table(spark, f"{work_dir}/t", t.scd2)
    stored = t.scd2.count()
    assert len(inc.apply_loads_to_numbered(table, feed, stop_after=dt.date(2024, 1, 4))) == 4
    first = {r["version_key"]: r for r in table.read().collect()}
    inc.apply_loads_to_numbered(table, feed)
    rows = {r["version_key"]: r for r in table.read().collect()}
    assert sorted(rows) == list(range(1, table.read().count() + 1))
    assert all(rows[k][:5] == r[:5] for k, r in first.items())
    opened = [rows[k]["Start_date"] for k in range(stored + 1, len(rows) + 1)]
    assert opened == sorted(opened)
    want = replay.replay_type2(t.scd2, inc._loads_batch(feed, inc.feed_loads(feed))).table().collect()
    assert_same_rows([r[1:] for r in rows.values()], want, "versions")


def test_daily_counts_from_the_stream(spark, sf001, work_dir):
    landing, feed = f"{work_dir}/landing", CustomerTables(spark, sf001).updates
    counter = DailyCounter(spark, f"{work_dir}/counts")
    for part in (feed.where("seq % 3 = 0"), feed.where("seq % 5 < 3")):   # the second repeats some
        part.coalesce(1).write.mode("append").parquet(landing)
        run_stream(spark, each_delivery_once(feed_stream(spark, landing)), counter,
                   f"{work_dir}/checkpoint").awaitTermination()
    feed.write.mode("append").parquet(landing)
    run_stream(spark, each_delivery_once(feed_stream(spark, landing)), counter,
               f"{work_dir}/checkpoint").awaitTermination()
    want = duck_rows(sf001, sql_file("../streaming/changes_by_day"))
    assert_same_rows(counter.by_day().collect(), want, "per day")
    assert counter.late.read().count() == counter.late.read().select("seq").distinct().count() == sum(r[2] for r in want)
