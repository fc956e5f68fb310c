"""Erase customers from every table that holds their data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.operators.timeline import split_last
from dimtrail.session import checkpointed
from dimtrail.sinks.table_log import TableLog


def blanked_customers(deliveries: DataFrame) -> DataFrame:
    """Customers whose last delivery has no name or no address: they asked to be erased."""
    last, _ = split_last(deliveries.where("Customer_id IS NOT NULL"), ["Customer_id"], ["load_date", "seq"])
    return last.where("Name IS NULL OR Address IS NULL").select("Customer_id")


def erase(tables: Mapping[str, tuple[TableLog, Column]], customers: DataFrame, tag: str) -> DataFrame:
    """Replace each table by the rows of all other customers; report what was removed.

    ``tables`` gives for each name the table and how a row names its customer, as text.  Returns one
    row per customer and table that held rows: Customer_id, table_name, n_rows.  Data that this job
    wrote and replaced is deleted; ``TableLog.discard_replaced`` names older copies.  A table that has
    seen ``tag`` is left alone, so a job that stopped goes on with the others.
    """
    asked = checkpointed(customers.distinct().select(
        "Customer_id", F.col("Customer_id").cast("string").alias("_who")))
    report = asked.select("Customer_id", F.lit("").alias("table_name"), F.lit(0).cast("long").alias("n_rows")).limit(0)
    for name, (table, who) in tables.items():
        if tag not in table.tags():
            rows = table.read().select(who.alias("_who"), F.struct("*").alias("row"))
            removed = rows.join(asked, "_who").groupBy("Customer_id").agg(F.count("*").alias("n_rows"))
            report = report.unionByName(checkpointed(removed.withColumn("table_name", F.lit(name))))
            table.replace(rows.join(asked.select("_who"), "_who", "left_anti").select("row.*"), tag)
        table.discard_replaced()
    return report
