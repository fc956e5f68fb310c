"""Readers for the stored customer dimension tables and the change feed.

Each table is read with a declared schema (never inferred) so types are fixed before any
operator runs: keys stay BIGINT (values above 2^53 keep full precision) and dates stay DATE.
Column pruning and filters reach the Parquet scan because nothing here materialises data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t(), True) for n, t in fields])


TYPE2_SCHEMA = _schema(("Customer_id", LongType), ("Name", StringType), ("Address", StringType),
                       ("Start_date", DateType), ("End_date", DateType),
                       ("Is_current", BooleanType))
TYPE6_SCHEMA = StructType([*TYPE2_SCHEMA.fields, StructField("Current_Address", StringType(), True)])
TYPE3_SCHEMA = _schema(("Customer_id", LongType), ("Name", StringType),
                       ("Current_Address", StringType), ("Previous_Address", StringType))
TYPE4_CURRENT_SCHEMA = _schema(("Customer_id", LongType), ("Name", StringType),
                               ("Address", StringType))
TYPE4_HISTORY_SCHEMA = _schema(("Customer_id", LongType), ("Name", StringType),
                               ("Address", StringType), ("Modify_on", DateType))
FEED_SCHEMA = _schema(("CustomerID", LongType), ("Name", StringType), ("Address", StringType),
                      ("seq", LongType), ("load_date", DateType),
                      ("changed_at", TimestampNTZType))
CSV_LINES_SCHEMA = _schema(("file_name", StringType), ("load_date", DateType),
                           ("line_no", LongType), ("line", StringType))
QUARANTINE_SCHEMA = _schema(("file_name", StringType), ("line_no", LongType), ("line", StringType),
                            ("reason", StringType))

REGISTRATIONS_SCHEMA = _schema(("registration_id", LongType), ("Name", StringType),
                               ("Address", StringType))

SCHEMAS = {
    "customer_scd2": TYPE2_SCHEMA,
    "customer_scd3": TYPE3_SCHEMA,
    "customer_scd4_current": TYPE4_CURRENT_SCHEMA,
    "customer_scd4_history": TYPE4_HISTORY_SCHEMA,
    "customer_updates": FEED_SCHEMA,
    "batch_csv_lines": CSV_LINES_SCHEMA,
    "customer_registrations": REGISTRATIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class CustomerTables:
    """The customer dimension tables and feed stored as Parquet in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def scd2(self) -> DataFrame:
        return self._read("customer_scd2")

    @property
    def scd3(self) -> DataFrame:
        return self._read("customer_scd3")

    @property
    def scd4_current(self) -> DataFrame:
        return self._read("customer_scd4_current")

    @property
    def scd4_history(self) -> DataFrame:
        return self._read("customer_scd4_history")

    @property
    def updates(self) -> DataFrame:
        return self._read("customer_updates")

    @property
    def csv_lines(self) -> DataFrame:
        return self._read("batch_csv_lines")

    @property
    def registrations(self) -> DataFrame:
        return self._read("customer_registrations")
