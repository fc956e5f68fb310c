"""Batch merges equal applying their rows one at a time (a brute-force model), plus edge cases.

Inputs are small tables the tests build, with NULL keys, NULL and empty values, repeated
keys, keys above 2^53, closed rows and NULL current flags.
"""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimtrail.operators.convert import type4_to_type2
from dimtrail.operators.temporal import as_of_join, overlapping_pairs
from dimtrail.operators.type2 import apply_type2_changes, type2_changes, type2_merge, type2_parts
from dimtrail.operators.type3 import type3_merge
from dimtrail.operators.type4 import type4_merge
from dimtrail.operators.timeline import version_ends
from dimtrail.sources.tables import TYPE2_SCHEMA, TYPE3_SCHEMA, TYPE4_CURRENT_SCHEMA
from tests.compare import assert_same_rows

D = dt.date(2024, 2, 1)
BIG = 9007199254740993
KEYS = st.sampled_from([1, 2, 3, BIG, None])
TEXT = st.sampled_from(["a", "b", "B ", "", None])
BATCH = StructType([StructField("seq", LongType()), StructField("Customer_id", LongType()),
                    StructField("Name", StringType()), StructField("Address", StringType())])
FAST = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])


def batch_df(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], BATCH)


# ------------------------------------------------------------------ brute-force models


def type2_apply_one(table, row, d):
    k, name, addr = row
    if k is None:
        return table + [(None, name, addr, d, None, True)]
    cur = [r for r in table if r[0] == k and r[5] is True]
    assert len(cur) <= 1
    out = [r if not (r[0] == k and r[5] is True) else (r[0], r[1], r[2], r[3], d, False)
           for r in table]
    return out + [(k, name, addr, d, None, True)]


def type3_apply_one(table, row):
    k, name, addr = row
    if k is None or not any(r[0] == k for r in table):
        return table + [(k, name, addr, None)]
    return [r if r[0] != k else (k, r[1], addr, r[2]) for r in table]


def type4_apply_one(current, history, row, d):
    k, name, addr = row
    if k is None:
        return current + [(None, name, addr)], history
    old = [r for r in current if r[0] == k]
    return ([r for r in current if r[0] != k] + [(k, name, addr)],
            history + [(r[0], r[1], r[2], d) for r in old])


# ------------------------------------------------------------------ generated inputs

batches = st.lists(st.tuples(KEYS, TEXT, TEXT), min_size=0, max_size=7)


@st.composite
def type2_tables(draw):
    rows = []
    for k in draw(st.lists(KEYS, max_size=4, unique=True)):
        start = dt.date(2020, 1, 1)
        for _ in range(draw(st.integers(0, 2))):
            end = start + dt.timedelta(days=draw(st.integers(0, 300)))
            flag = draw(st.sampled_from([False, False, None]))
            rows.append((k, draw(TEXT), draw(TEXT), start, end, flag))
            start = end
        if draw(st.booleans()):
            rows.append((k, draw(TEXT), draw(TEXT), start, None, True))
    return rows


@st.composite
def keyed_tables(draw, width):
    keys = draw(st.lists(KEYS, max_size=4, unique=True))
    rows = [(k, *[draw(TEXT) for _ in range(width)]) for k in keys]
    if draw(st.booleans()):
        rows.append((None, *[draw(TEXT) for _ in range(width)]))
    return rows


@FAST
@given(stored=type2_tables(), rows=batches)
def test_type2_batch_equals_rows_one_at_a_time(spark, stored, rows):
    expected = stored
    for r in rows:
        expected = type2_apply_one(expected, r, D)
    dim = spark.createDataFrame(stored, TYPE2_SCHEMA)
    b = batch_df(spark, rows)
    assert_same_rows(type2_merge(dim, b, D).collect(), expected, "type2")
    changes = type2_changes(dim, b, D)
    assert_same_rows(apply_type2_changes(dim, changes).collect(), expected, "apply changes")


@FAST
@given(stored=keyed_tables(3), rows=batches)
def test_type3_batch_equals_rows_one_at_a_time(spark, stored, rows):
    expected = stored
    for r in rows:
        expected = type3_apply_one(expected, r)
    dim = spark.createDataFrame(stored, TYPE3_SCHEMA)
    got = type3_merge(dim, batch_df(spark, rows)).collect()
    assert_same_rows(got, expected, "type3")


@FAST
@given(stored=keyed_tables(2), rows=batches)
def test_type4_batch_equals_rows_one_at_a_time(spark, stored, rows):
    cur, hist = stored, []
    for r in rows:
        cur, hist = type4_apply_one(cur, hist, r, D)
    dim = spark.createDataFrame(stored, TYPE4_CURRENT_SCHEMA)
    got_cur, got_hist = type4_merge(dim, batch_df(spark, rows), D)
    assert_same_rows(got_cur.collect(), cur, "type4 current")
    assert_same_rows(got_hist.collect(), hist, "type4 history")


loads = st.lists(st.tuples(st.integers(0, 3), KEYS, TEXT, TEXT), max_size=8)


@FAST
@given(stored=type2_tables(), feed=loads)
def test_type2_replay_equals_load_by_load(spark, stored, feed):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [(i + 1, days[d], k, n, a) for i, (d, k, n, a) in enumerate(feed)]
    expected = stored
    for d in days:
        for r in [r for r in rows if r[1] == d]:
            expected = type2_apply_one(expected, r[2:], d)
    schema = "seq bigint, load_date date, Customer_id bigint, Name string, Address string"
    f = spark.createDataFrame(rows, schema)
    dim = spark.createDataFrame(stored, TYPE2_SCHEMA)
    got = type2_merge(dim, f, order_by=("load_date", "seq"), effective_col="load_date")
    assert_same_rows(got.collect(), expected, "replay")


@FAST
@given(stored=keyed_tables(3), feed=loads)
def test_type3_replay_equals_load_by_load(spark, stored, feed):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [(i + 1, days[d], k, n, a) for i, (d, k, n, a) in enumerate(feed)]
    expected = stored
    for d in days:
        for r in [r for r in rows if r[1] == d]:
            expected = type3_apply_one(expected, r[2:])
    schema = "seq bigint, load_date date, Customer_id bigint, Name string, Address string"
    f = spark.createDataFrame(rows, schema)
    got = type3_merge(spark.createDataFrame(stored, TYPE3_SCHEMA), f,
                      order_by=("load_date", "seq"))
    assert_same_rows(got.collect(), expected, "type3 replay")


@FAST
@given(stored=keyed_tables(2), feed=loads)
def test_type4_replay_equals_load_by_load(spark, stored, feed):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [(i + 1, days[d], k, n, a) for i, (d, k, n, a) in enumerate(feed)]
    cur, hist = stored, []
    for d in days:
        for r in [r for r in rows if r[1] == d]:
            cur, hist = type4_apply_one(cur, hist, r[2:], d)
    schema = "seq bigint, load_date date, Customer_id bigint, Name string, Address string"
    f = spark.createDataFrame(rows, schema)
    got_cur, got_hist = type4_merge(spark.createDataFrame(stored, TYPE4_CURRENT_SCHEMA), f,
                                    order_by=("load_date", "seq"), effective_col="load_date")
    assert_same_rows(got_cur.collect(), cur, "type4 replay current")
    assert_same_rows(got_hist.collect(), hist, "type4 replay history")


# ------------------------------------------------------------------ edge cases


def test_records_keep_list_order_and_empty_list_is_a_no_op(spark):
    from dimtrail.sources.records import batch_from_records
    b = batch_from_records(spark, [{"CustomerID": 1, "Name": "John D", "Address": "SF"},
                                   {"customerid": 3, "name": "Joe", "address": None}])
    assert [tuple(r) for r in b.collect()] == [(1, 1, "John D", "SF"), (2, 3, "Joe", None)]
    dim = spark.createDataFrame([(1, "a", "x", dt.date(2020, 1, 1), None, True)], TYPE2_SCHEMA)
    empty = batch_from_records(spark, []).withColumnRenamed("CustomerID", "Customer_id")
    assert_same_rows(type2_merge(dim, empty, D).collect(), dim.collect(), "no-op")


def test_identical_row_still_counts_as_a_change(spark):
    dim2 = spark.createDataFrame([(1, "a", "x", dt.date(2020, 1, 1), None, True)], TYPE2_SCHEMA)
    b = batch_df(spark, [(1, "a", "x")])
    assert type2_merge(dim2, b, D).count() == 2
    dim3 = spark.createDataFrame([(1, "a", "x", None)], TYPE3_SCHEMA)
    assert type3_merge(dim3, b).collect()[0][2:] == ("x", "x")
    dim4 = spark.createDataFrame([(1, "a", "x")], TYPE4_CURRENT_SCHEMA)
    assert type4_merge(dim4, b, D)[1].count() == 1


def test_skip_unchanged_ignores_repeats(spark):
    dim2 = spark.createDataFrame([(1, "a", "x", dt.date(2020, 1, 1), None, True),
                                  (2, "b", None, dt.date(2020, 1, 1), None, True)], TYPE2_SCHEMA)
    b = batch_df(spark, [(1, "a", "x"), (1, "a", "y"), (1, "a", "y"), (2, "b", None),
                         (3, "c", "z"), (3, "c", "z"), (None, "n", "n")])
    got = type2_merge(dim2, b, D, skip_unchanged=True).collect()
    assert_same_rows(got, [
        (1, "a", "x", dt.date(2020, 1, 1), D, False), (1, "a", "y", D, None, True),
        (2, "b", None, dt.date(2020, 1, 1), None, True),
        (3, "c", "z", D, None, True),
        (None, "n", "n", D, None, True)], "skip unchanged")


def test_skip_unchanged_orders_by_all_columns(spark):
    """A, B and A again: line numbers restart in the second file, so neither column suffices."""
    dim = spark.createDataFrame([(1, "n", "A", dt.date(2020, 1, 1), None, True)], TYPE2_SCHEMA)
    b = spark.createDataFrame([("f1", 70_000, 1, "n", "B"), ("f2", 2, 1, "n", "A"), ("f2", 3, 1, "n", "A")],
                              "file_name string, line_no long, Customer_id long, Name string, Address string")
    got = type2_merge(dim, b, D, order_by=("file_name", "line_no"), skip_unchanged=True).collect()
    assert sorted((r["Address"], r["Is_current"]) for r in got) == [("A", False), ("A", True), ("B", False)]


def test_ties_fail_in_archived_rows_too(spark):
    b = spark.createDataFrame([(1, 1, "a", "x"), (1, 1, "b", "y")], BATCH)
    with pytest.raises(Exception, match="tie"):
        type4_merge(spark.createDataFrame([], TYPE4_CURRENT_SCHEMA), b, D)[1].collect()


def test_tied_order_fails(spark):
    dim = spark.createDataFrame([], TYPE2_SCHEMA)
    b = spark.createDataFrame([(1, 1, "a", "x"), (1, 1, "b", "y")], BATCH)
    with pytest.raises(Exception, match="tie"):
        type2_merge(dim, b, D).collect()
    with pytest.raises(Exception, match="tie"):
        type3_merge(spark.createDataFrame([], TYPE3_SCHEMA), b).collect()


def test_two_current_rows_for_a_touched_key_fail(spark):
    dim = spark.createDataFrame([(1, "a", "x", dt.date(2020, 1, 1), None, True),
                                 (1, "b", "y", dt.date(2021, 1, 1), None, True)], TYPE2_SCHEMA)
    with pytest.raises(Exception, match="several current"):
        type2_merge(dim, batch_df(spark, [(1, "c", "z")]), D).collect()


def test_null_keys_never_match(spark):
    dim = spark.createDataFrame([(None, "s", "t", dt.date(2020, 1, 1), None, True)],
                                TYPE2_SCHEMA)
    b = batch_df(spark, [(None, "a", "x"), (None, "b", "y")])
    got = type2_merge(dim, b, D).collect()
    assert_same_rows(got, [(None, "s", "t", dt.date(2020, 1, 1), None, True),
                           (None, "a", "x", D, None, True), (None, "b", "y", D, None, True)],
                     "null keys")


def test_empty_batch_and_empty_table(spark):
    dim = spark.createDataFrame([(1, "a", "x", dt.date(2020, 1, 1), None, True)], TYPE2_SCHEMA)
    assert_same_rows(type2_merge(dim, batch_df(spark, []), D).collect(), dim.collect(), "empty")
    empty = spark.createDataFrame([], TYPE2_SCHEMA)
    got = type2_merge(empty, batch_df(spark, [(1, "a", "x")]), D).collect()
    assert_same_rows(got, [(1, "a", "x", D, None, True)], "first load")


def test_lower_case_target_keeps_its_spelling(spark):
    schema = "customer_id bigint, name string, address string, start_date date, " \
             "end_date date, is_current boolean"
    dim = spark.createDataFrame([(1, "a", "x", dt.date(2020, 1, 1), None, True)], schema)
    out = type2_merge(dim, batch_df(spark, [(1, "b", "y")]), D)
    assert out.columns == ["customer_id", "name", "address", "start_date", "end_date",
                           "is_current"]
    assert out.count() == 2


def test_big_keys_match_exactly(spark):
    dim = spark.createDataFrame([(BIG, "a", "x", dt.date(2020, 1, 1), None, True)],
                                TYPE2_SCHEMA)
    b = batch_df(spark, [(BIG, "b", "y"), (BIG - 1, "c", "z")])
    p = type2_parts(dim, b, D)
    assert [r[0] for r in p.expired.collect()] == [BIG]
    assert sorted(r[0] for r in p.first_versions().collect()) == [BIG - 1]


def test_version_ends_single_row_per_load_reaches_window(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1), (1, dt.date(2024, 1, 1), 2), (1, dt.date(2024, 1, 8), 3)],
        "k bigint, _eff date, seq bigint")
    versions, first = version_ends(rows, ["k"], ["seq"])
    got = sorted((r["seq"], r["_end"]) for r in versions.collect())
    assert got == [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 8)), (3, None)]
    assert [tuple(r) for r in first.collect()] == [(1, dt.date(2024, 1, 1))]


def test_busy_key_in_reads_by_day(spark):
    """One key has thousands of versions of one day, all but one without length."""
    rows = [(1, "n", str(i), D, D, False) for i in range(3000)] + [(1, "n", "last", D, None, True)]
    dim = spark.createDataFrame(rows + rows[-1:], TYPE2_SCHEMA)
    assert [tuple(r) for r in overlapping_pairs(dim).collect()] == [(1, 1)]
    events = spark.createDataFrame([(i, 1) for i in range(3000)], "id long, k long")
    got = as_of_join(events, dim, "k", F.lit(D))
    assert got.count() == 3000 and got.where("stored_Address = 'last'").count() == 3000
    history = dim.select("Customer_id", "Name", "Address", F.lit(D).alias("Modify_on"))
    rebuilt = type4_to_type2(spark.createDataFrame([], TYPE4_CURRENT_SCHEMA), history)
    assert rebuilt.count() == 3001 and rebuilt.where(F.col("Start_date") < D).count() == 1
