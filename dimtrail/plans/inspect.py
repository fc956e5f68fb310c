"""Checks, profiles, point-in-time reads and conversions over the stored customer tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; parameters (days, loads)
have defaults and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.operators import convert, quality, sketches, temporal
from dimtrail.operators.type2 import type2_parts
from dimtrail.sources.csv_lines import parse_csv_lines
from dimtrail.sources.feed import dedupe_deliveries
from dimtrail.sources.tables import SCHEMAS, CustomerTables, read_table

AS_OF_DAY = dt.date(2023, 6, 30)
BEFORE_DAY = dt.date(2023, 1, 1)
AFTER_DAY = dt.date(2023, 12, 31)
CSV_LOAD = dt.date(2024, 2, 1)


def _deliveries(t: CustomerTables) -> DataFrame:
    return dedupe_deliveries(t.updates).withColumnRenamed("CustomerID", "Customer_id")


# ---------------------------------------------------------------- feed checks


def feed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-load data-quality counts for the change feed."""
    return quality.feed_load_report(CustomerTables(spark, folder).updates)


def repeated_batch_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys a load names more than once (to be applied in order within the load)."""
    t = CustomerTables(spark, folder)
    return quality.repeated_keys_per_load(_deliveries(t)).select(
        "load_date", "Customer_id", "deliveries", "first_seq", "last_seq")


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose change time precedes the key's previously applied delivery's."""
    t = CustomerTables(spark, folder)
    return quality.late_deliveries(_deliveries(t)).select(
        "seq", "Customer_id", "load_date", "changed_at", "prev_seq", "prev_changed_at")


def feed_heavy_keys(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the deliveries."""
    return sketches.heavy_keys(_deliveries(CustomerTables(spark, folder)), min_share=min_share)


def distinct_keys_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per load."""
    t = CustomerTables(spark, folder)
    return sketches.approx_distinct_per_group(t.updates, "load_date", "CustomerID")


# ---------------------------------------------------------------- dimension checks


def type2_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 rows and keys that break the versioning invariants."""
    return quality.type2_violations(CustomerTables(spark, folder).scd2)


def type2_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose Type 2 validity intervals overlap, with the number of overlapping pairs."""
    return temporal.overlapping_pairs(CustomerTables(spark, folder).scd2)


def type3_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once in the Type 3 table."""
    return quality.duplicate_keys(CustomerTables(spark, folder).scd3)


def type4_current_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored more than once in the Type 4 current table."""
    return quality.duplicate_keys(CustomerTables(spark, folder).scd4_current)


def type2_type4_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the open Type 2 version and the Type 4 current row disagree."""
    t = CustomerTables(spark, folder)
    return quality.reconcile_current(t.scd2, t.scd4_current)


def type2_versions_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: versions stored, distinct addresses, first and last start."""
    return quality.version_counts(CustomerTables(spark, folder).scd2)


def closed_version_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of closed Type 2 version lengths in days."""
    return sketches.length_quantiles(CustomerTables(spark, folder).scd2)


# ---------------------------------------------------------------- filters


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The open Type 2 versions."""
    return CustomerTables(spark, folder).scd2.where(F.col("Is_current").eqNullSafe(True))


def closed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The closed Type 2 versions (passed through unchanged by every merge)."""
    return CustomerTables(spark, folder).scd2.where(F.col("Is_current").eqNullSafe(False))


def deduplicated_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery."""
    return dedupe_deliveries(CustomerTables(spark, folder).updates)


# ---------------------------------------------------------------- point in time


def type2_on_day(spark: SparkSession, folder: str, day=AS_OF_DAY) -> DataFrame:
    """Each customer's Type 2 version valid on ``day``."""
    return temporal.type2_as_of(CustomerTables(spark, folder).scd2, day)


def feed_with_version_then(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery with the stored Type 2 version valid on the day the source changed it."""
    t = CustomerTables(spark, folder)
    d = _deliveries(t).where(F.col("Customer_id").isNotNull()).select(
        "seq", "Customer_id", "changed_at")
    return temporal.as_of_join(d, t.scd2, "Customer_id", F.to_date("changed_at"))


def type2_address_changes(spark: SparkSession, folder: str, day1=BEFORE_DAY,
                          day2=AFTER_DAY) -> DataFrame:
    """Customers whose valid address differs between two days."""
    return temporal.changed_between(CustomerTables(spark, folder).scd2, day1, day2)


def type4_on_day(spark: SparkSession, folder: str, day=AS_OF_DAY) -> DataFrame:
    """Each customer's values on ``day`` from the Type 4 current and history tables."""
    t = CustomerTables(spark, folder)
    return temporal.type4_as_of(t.scd4_current, t.scd4_history, day)


def type2_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history with consecutive identical versions collapsed."""
    return temporal.compact_versions(CustomerTables(spark, folder).scd2)


# ---------------------------------------------------------------- conversions


def type4_from_type2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 4 current and history rows derived from the Type 2 table, tagged by target."""
    return convert.type2_to_type4(CustomerTables(spark, folder).scd2)


def type3_from_type2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 3 rows (current and previous address) derived from the Type 2 table."""
    return convert.type2_to_type3(CustomerTables(spark, folder).scd2)


def type2_from_type4(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 versions rebuilt from the Type 4 current and history tables."""
    t = CustomerTables(spark, folder)
    return convert.type4_to_type2(t.scd4_current, t.scd4_history)


# ---------------------------------------------------------------- CSV drops


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change rows parsed from the dropped CSV lines."""
    recs, _ = parse_csv_lines(CustomerTables(spark, folder).csv_lines)
    return recs.select("file_name", "line_no", "load_date", "Customer_id", "Name", "Address")


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed CSV lines with the reason each was rejected."""
    _, rej = parse_csv_lines(CustomerTables(spark, folder).csv_lines)
    return rej


def type2_after_csv_drop(spark: SparkSession, folder: str, load_date=CSV_LOAD) -> DataFrame:
    """The next Type 2 table after applying one day's CSV drop as a single batch."""
    t = CustomerTables(spark, folder)
    recs, _ = parse_csv_lines(t.csv_lines.where(F.col("load_date") == F.lit(load_date)))
    return type2_parts(t.scd2, recs, load_date, order_by=("file_name", "line_no")).table()


# ---------------------------------------------------------------- database stand-ins


def stored_type2_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole Type 2 table read from its stand-in location with its declared types.

    Against a database the same table is read with ``dimtrail.sources.jdbc.read_jdbc_table``
    in parallel key ranges; here the Parquet copy stands in for the database table.
    """
    return CustomerTables(spark, folder).scd2


OPEN_VERSIONS_QUERY = "SELECT * FROM customer_scd2 WHERE Is_current"


def stored_query_result(spark: SparkSession, folder: str,
                        query: str = OPEN_VERSIONS_QUERY) -> DataFrame:
    """The result of a caller-supplied query over the stored tables.

    Against a database ``dimtrail.sources.jdbc.read_jdbc_query`` hands the query to the
    database; here the query runs in Spark SQL over the Parquet stand-ins, under their table
    names.  It runs in a session of its own, so the caller's views stay as they are.
    """
    own = spark.newSession()
    for name in SCHEMAS:
        read_table(own, folder, name).createOrReplaceTempView(name)
    return own.sql(query)
