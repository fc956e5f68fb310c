"""Questions to the whole history, compared with SQL or brute force."""

import datetime as dt
import itertools
import os
import unicodedata

import pytest
from pyspark.sql import functions as F
from dimtrail.operators.bitemporal import _later_least_load, bitemporal_history
from dimtrail.operators.history_join import history_join
from dimtrail.operators.matching import near_matches
from tests.compare import assert_same_rows

CASES = ["feed_bitemporal", "type2_beside_type4", "customers_who_came_back"]


def test_beliefs_about_any_day_with_very_late_deliveries(spark):
    # Key 1 arrives in reverse, key 2 in no order at all.
    rows = [(i, 1, f"n{i}", None, 20 - i, i) for i in range(1, 15)]
    rows += [(20 + i, 2, f"m{i}", None, i * 7 % 13 + 1, i * 5 % 11 + 1) for i in range(30)]
    day = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(40)]
    table = spark.createDataFrame(
        [(s, k, n, a, day[load], dt.datetime.combine(day[change], dt.time(s % 24)))
         for s, k, n, a, load, change in [(s, k, n, a, max(l, c), c) for s, k, n, a, l, c in rows]],
        "seq long, Customer_id long, Name string, Address string, load_date date, changed_at timestamp_ntz")
    source, out = table.collect(), bitemporal_history(table).collect()
    for key, x, y in itertools.product((1, 2), day[::3], day[::2]):
        known = [r for r in source if r["Customer_id"] == key and r["load_date"] <= x
                 and r["changed_at"].date() <= y]
        want = [max(known, key=lambda r: (r["changed_at"], r["seq"]))["seq"]] if known else []
        got = [r["seq"] for r in out if r["Customer_id"] == key and r["known_from"] <= x
               and (r["known_to"] is None or x < r["known_to"]) and r["valid_from"] <= y
               and (r["valid_to"] is None or y < r["valid_to"])]
        assert got == want, (key, x, y)


def test_long_histories_join_year_by_year(spark, sf001):
    def days(seed, n):
        start = F.date_add(F.lit("2015-01-01").cast("date"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(3000)).cast("int"))
        return spark.range(n).select((F.col("id") % 2).alias("k"), F.when(F.col("id") % 9 > 0, start).alias("s"),
                                     F.when(F.col("id") % 7 > 0, F.date_add(start, (F.col("id") % 900).cast("int"))).alias("e"),
                                     F.col("id").alias("n"))
    a, b = days(1, 150), days(2, 130)
    options = ("k", ("s", "e"), ("s", "e"), {"n": "a"}, {"n": "b"})
    whole = history_join(a, b, *options)
    assert whole.count() > 1000
    assert_same_rows(history_join(a, b, *options, long_history=10).collect(), whole.collect(), "by year")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return " ".join(unicodedata.normalize("NFC", text or "").lower().replace("\t", " ").split())


def all_matches(asked, stored):
    out = {}
    stored = [(i, plain(n), plain(a)) for i, n, a in stored if i is not None]
    for r, name, address in asked:
        name, address = plain(name), plain(address)
        for i, n, a in stored:
            if not (name and n and address and a) or abs(len(name) - len(n)) > 2 or abs(len(address) - len(a)) > 3:
                continue
            d = distance(name, n)
            if d <= 2 and (e := distance(address, a)) <= 3:
                out[r, i] = min(d + e, out.get((r, i), 9))
    return [(r, i, d) for (r, i), d in out.items()]


def test_no_near_name_is_missed(spark):
    names = ["".join(p) for n in range(1, 6) for p in itertools.product("ab", repeat=n)]
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(names)], "i long, Name string, Address string")
    got = near_matches(rows, rows.withColumnRenamed("i", "j"), "i", "j")
    want = [(i, j, d) for i, a in enumerate(names) for j, b in enumerate(names) if (d := distance(a, b)) <= 2]
    assert_same_rows(got.collect(), want, "short names")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cut_names_are_not_gathered_in_one_place(spark):
    rows = spark.createDataFrame([(1, "Ann Lee", "1 High St")], "i long, Name string, Address string")
    assert "Broadcast" not in _plan(near_matches(rows, rows.withColumnRenamed("i", "j"), "i", "j"))


def test_no_row_looks_through_all_rows_after_it(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1, 1)], "key int, day int, load int, changed_at int, seq int")
    plan = _plan(_later_least_load(rows))
    assert "Window" in plan and "unboundedfollowing" not in plan.lower()
