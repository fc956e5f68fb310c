"""Relational databases as sources and sinks, through Spark's JDBC data source.

Connection settings (URL, user, password, driver) always come from the caller; nothing here
stores or derives them.  Reads are parallel: the database splits a table's keys into ranges of
about as many rows each, so a few very large keys do not leave one task with nearly all rows.
Rows without a key form a range of their own.  Writes of a
replaced table go through staged Parquet first (see ``dimtrail.sinks.table_log``), never from
a plan that still reads the table being overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)  # user, password, driver, ...
    fetch_size: int = 10_000
    batch_size: int = 10_000

    def options(self, **extra) -> dict[str, str]:
        opts = {"url": self.url, "fetchsize": str(self.fetch_size),
                "batchsize": str(self.batch_size)}
        opts.update({k: str(v) for k, v in self.properties.items()})
        opts.update({k: str(v) for k, v in extra.items()})
        return opts


def split_points_query(table: str, column: str, num_partitions: int) -> str:
    """SQL for the first key of each of ``num_partitions`` parts that hold equally many rows."""
    return (f"SELECT DISTINCT MIN({column}) AS first_key FROM "
            f"(SELECT {column}, NTILE({max(1, num_partitions)}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) parts GROUP BY part")


def range_conditions(column: str, first_keys: Iterable[int]) -> list[str]:
    """Conditions that each row meets exactly one of: no key, or a key between two first keys."""
    inner = sorted(set(first_keys))[1:]
    if not inner:
        return [f"{column} IS NULL", f"{column} IS NOT NULL"]
    return [f"{column} IS NULL", f"{column} < {inner[0]}",
            *[f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(inner, inner[1:])],
            f"{column} >= {inner[-1]}"]


def read_jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str,
                    partition_column: str | None = None, num_partitions: int = 8,
                    schema_ddl: str | None = None) -> DataFrame:
    """Read a whole table in parallel ranges of the integer ``partition_column``.

    Finding the ranges makes the database sort that column once; an index on it saves that.

    ``schema_ddl`` (e.g. ``"Customer_id BIGINT, Name STRING"``) fixes the Spark types of the
    columns, so keys above 2^53 stay exact BIGINTs whatever the driver reports.
    """
    opts = conn.options()
    if schema_ddl:
        opts["customSchema"] = schema_ddl
    if not partition_column:
        return spark.read.format("jdbc").options(**opts, dbtable=table).load()
    points = read_jdbc_query(spark, conn, split_points_query(table, partition_column, num_partitions))
    conditions = range_conditions(partition_column, [int(r[0]) for r in points.collect()])
    return spark.read.jdbc(opts.pop("url"), table, predicates=conditions, properties=opts)


def read_jdbc_query(spark: SparkSession, conn: JdbcConnection, query: str,
                    schema_ddl: str | None = None) -> DataFrame:
    """Read the result of a caller-supplied query, executed by the database."""
    opts = conn.options(query=query)
    if schema_ddl:
        opts["customSchema"] = schema_ddl
    return spark.read.format("jdbc").options(**opts).load()


def replace_jdbc_table(staged: DataFrame, conn: JdbcConnection, table: str,
                       num_partitions: int = 8) -> None:
    """Replace a table's rows with a staged (already materialised) result.

    ``truncate`` keeps the table definition; the rows come from staged Parquet, so the
    write never reads the table it empties.  This is not atomic across the truncate and the
    inserts; the staged copy is the recovery source.
    """
    (staged.repartition(num_partitions).write.format("jdbc")
     .options(**conn.options(dbtable=table, truncate="true")).mode("overwrite").save())


def append_jdbc_rows(rows: DataFrame, conn: JdbcConnection, table: str) -> None:
    """Insert rows in parallel, batched ``batch_size`` rows per statement batch."""
    rows.write.format("jdbc").options(**conn.options(dbtable=table)).mode("append").save()
