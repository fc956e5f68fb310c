"""JDBC option building (no database is started by the tests)."""

from pyspark.sql import functions as F

from dimtrail.sources.jdbc import JdbcConnection, range_conditions, split_points_query
from dimtrail.sources.tables import CustomerTables


def test_ranges_hold_every_row_once_and_are_even(spark, sf01):
    """A few keys of the table lie far above the others."""
    dim = CustomerTables(spark, sf01).scd2
    dim.createOrReplaceTempView("split_points_input")
    points = spark.sql(split_points_query("split_points_input", "Customer_id", 8)).collect()
    conditions = range_conditions("Customer_id", [r[0] for r in points])
    met = [F.expr(c).cast("int") for c in conditions]
    assert dim.where(sum((F.coalesce(m, F.lit(0)) for m in met), F.lit(0)) != 1).isEmpty()
    sizes = dim.agg(*[F.count_if(F.expr(c)) for c in conditions]).first()
    assert sum(sizes) == dim.count() and max(sizes) <= 2 * dim.count() / 8


def test_ranges_of_a_table_without_keys():
    assert range_conditions("k", []) == ["k IS NULL", "k IS NOT NULL"]


def test_connection_options_come_from_the_caller():
    # Made-up connection settings for the test.
    c = JdbcConnection("jdbc:example://host/db", {"user": "u", "password": "p"})
    o = c.options(dbtable="t")
    assert o["url"] == "jdbc:example://host/db" and o["user"] == "u" and o["dbtable"] == "t"
    assert o["fetchsize"] == "10000"


def test_stand_in_reads_keep_types(spark, sf001):
    from dimtrail.plans import inspect
    df = inspect.stored_type2_table(spark, sf001)
    assert dict(df.dtypes)["Customer_id"] == "bigint"
    q = inspect.stored_query_result(spark, sf001)
    assert q.where("NOT Is_current OR Is_current IS NULL").count() == 0


def test_queries_leave_the_callers_views_alone(spark, sf001):
    from dimtrail.plans import inspect
    spark.range(3).createOrReplaceTempView("customer_scd2")
    assert inspect.stored_query_result(spark, sf001).columns[0] == "Customer_id"
    assert spark.table("customer_scd2").count() == 3
    spark.catalog.dropTempView("customer_scd2")
