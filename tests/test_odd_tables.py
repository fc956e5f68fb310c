"""Queries over the small tables with extra NULLs, repeated rows and repeated keys."""

import os

import pytest

from dimtrail.plans import inspect, loads, replay
from tests.compare import duck_rows
from tests.conftest import data_root

CASES = [
    (loads.type2_change_set, "type2_change_set"),
    (loads.type2_table_from_change_set, "next_type2_table"),
    (loads.next_type3_table, "next_type3_table"),
    (loads.type4_change_set, "type4_change_set"),
    (replay.type2_after_all_loads, "type2_after_all_loads"),
    (replay.type2_by_change_day, "type2_by_change_day"),
    (replay.type2_after_full_extract, "type2_after_full_extract"),
    (replay.type2_without_load, "type2_without_load"),
    (replay.type3_after_all_loads, "type3_after_all_loads"),
    (replay.type4_history_of_all_loads, "type4_history_of_all_loads"),
    (inspect.type2_compacted, "type2_compacted"),
    (inspect.type2_overlaps, "type2_overlaps"),
    (inspect.feed_with_version_then, "feed_with_version_then"),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_merge_refuses_keys_with_several_current_rows(spark, odd):
    several = duck_rows(odd, """
        SELECT count(*) FROM (SELECT Customer_id FROM customer_scd2 WHERE Is_current
                              AND Customer_id IN (SELECT CustomerID FROM customer_updates
                                                  WHERE load_date = DATE '2024-02-01')
                              GROUP BY 1 HAVING count(*) > 1)""")[0][0]
    if several == 0:
        pytest.skip("no touched key with several current rows in these tables")
    with pytest.raises(Exception, match="several current rows"):
        loads.next_type2_table(spark, odd).collect()
