"""Approximate profiles checked against exact answers within their stated bounds, and the
Type 4 to Type 2 rebuild checked by a round trip."""

from dimtrail.operators.convert import type2_to_type4
from dimtrail.plans import inspect
from dimtrail.sources.tables import CustomerTables
from tests.compare import assert_same_rows, duck_rows


def test_heavy_keys_bounds(spark, sf01):
    got = {r["Customer_id"]: (r["deliveries"], r["share"])
           for r in inspect.feed_heavy_keys(spark, sf01).collect()}
    exact = duck_rows(sf01, """
        WITH d AS (SELECT DISTINCT ON (seq) * FROM customer_updates WHERE CustomerID IS NOT NULL)
        SELECT CustomerID, count(*), count(*) / (SELECT count(*) FROM d) FROM d GROUP BY 1""")
    n = sum(c for _, c, _ in exact)
    for key, cnt, share in exact:
        if share >= 0.01:
            assert key in got
        if share < 0.005:
            assert key not in got
        if key in got:
            assert abs(got[key][0] - cnt) <= 0.001 * n
    assert got, "the hot customer must be reported"


def test_distinct_keys_within_five_percent(spark, sf01):
    exact = dict(duck_rows(sf01, "SELECT load_date, count(DISTINCT CustomerID) "
                                 "FROM customer_updates GROUP BY 1"))
    got = dict((r[0], r[1]) for r in inspect.distinct_keys_per_load(spark, sf01).collect())
    assert set(got) == set(exact)
    for d, e in exact.items():
        assert abs(got[d] - e) <= 0.05 * e


def test_length_quantiles_rank_within_one_percent(spark, sf01):
    lengths = sorted(r[0] for r in duck_rows(
        sf01, "SELECT End_date - Start_date FROM customer_scd2 WHERE End_date IS NOT NULL"))
    n = len(lengths)
    got = {r["q"]: r["days"] for r in inspect.closed_version_lengths(spark, sf01).collect()}
    assert sorted(got) == [0.01, 0.25, 0.5, 0.75, 0.99]
    for q, days in got.items():
        lo = sum(1 for x in lengths if x < days)
        hi = sum(1 for x in lengths if x <= days)
        assert days in lengths
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_type4_to_type2_round_trip(spark, sf01):
    t = CustomerTables(spark, sf01)
    rebuilt = inspect.type2_from_type4(spark, sf01)
    back = type2_to_type4(rebuilt)
    cur = back.where("target = 'current'").select("Customer_id", "Name", "Address")
    assert_same_rows(cur.collect(), t.scd4_current.collect(), "current")
    hist = back.where("target = 'history' AND Customer_id IS NOT NULL").drop("target")
    assert_same_rows(hist.collect(),
                     t.scd4_history.where("Customer_id IS NOT NULL").distinct().collect(),
                     "history")
