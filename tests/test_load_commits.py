"""Committing a load writes what it opens and closes, never the whole table again."""

import datetime as dt
import re

from dimtrail.operators.timeline import EFF, version_ends
from dimtrail.plans import incremental as inc
from dimtrail.sources.tables import FEED_SCHEMA, TYPE2_SCHEMA, TYPE4_CURRENT_SCHEMA
from tests.compare import assert_same_rows

START, T0 = dt.date(2023, 1, 1), dt.datetime(2024, 1, 1)
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
FEED = [(1, "n", "b", 1, DAYS[0], T0), (1, "n", "c", 2, DAYS[1], T0), (1, "n", "d", 3, DAYS[1], T0),
        (2, "n", "e", 4, DAYS[2], T0), (None, "n", "f", 5, DAYS[2], T0)]


def test_type2_loads_leave_other_current_rows_unwritten(spark, work_dir):
    table = inc.type2_table(spark, f"{work_dir}/t")
    inc.create_table(table, spark.createDataFrame(
        [(k, "n", "a", START, None, True) for k in range(1, 30)], TYPE2_SCHEMA))
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    inc.apply_loads_type2(table, feed, stop_after=DAYS[1])
    assert_same_rows(table.read().where("Customer_id < 3").collect(), [
        (1, "n", "a", START, DAYS[0], False), (1, "n", "b", DAYS[0], DAYS[1], False),
        (1, "n", "c", DAYS[1], DAYS[1], False), (1, "n", "d", DAYS[1], None, True),
        (2, "n", "a", START, None, True)], "two loads")
    assert table.current.read_last_commit().count() == 1
    inc.apply_loads_type2(table, feed)
    assert table.current.read().count() == 30 and table.read().count() == 34


def test_type4_loads_leave_other_current_rows_unwritten(spark, work_dir):
    current, history = inc.type4_tables(spark, f"{work_dir}/c", f"{work_dir}/h")
    inc.create_table(current, spark.createDataFrame([(k, "n", "a") for k in range(1, 30)],
                                                    TYPE4_CURRENT_SCHEMA))
    inc.apply_loads_type4(current, history, spark.createDataFrame(FEED, FEED_SCHEMA))
    assert current.read_last_commit().count() == 2 and current.read().count() == 30
    assert_same_rows(history.read().collect(), [
        (1, "n", "a", DAYS[0]), (1, "n", "b", DAYS[1]), (1, "n", "c", DAYS[1]), (2, "n", "a", DAYS[2])],
        "history")


def test_rows_move_once_to_learn_their_end(spark, capsys):
    rows = spark.createDataFrame(FEED, FEED_SCHEMA).withColumnRenamed("load_date", EFF)
    version_ends(rows, ["CustomerID"], ["seq"])[0].explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", capsys.readouterr().out)
    assert sum("Address#" in columns for columns in moved) == 1
