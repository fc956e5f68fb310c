"""Set two histories of the same keys side by side, for every stretch of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_HISTORY = 1000   # versions of one key beyond which they are compared year by year


def type4_intervals(current: DataFrame, history: DataFrame, key: str = "Customer_id",
                    modified: str = "Modify_on") -> DataFrame:
    """Type 4 rows with the days they were valid on: ``valid_from`` and ``valid_to``.

    A history row was valid from the key's next smaller ``modified`` day until its own, a current
    row from the largest one on.  NULL stands for the beginning of time, and for no end.
    """
    days = history.where(F.col(key).isNotNull()).select(key, modified).distinct()
    before = F.lag(modified).over(Window.partitionBy(key).orderBy(modified))
    last = days.groupBy(key).agg(F.max(modified).alias("valid_from"))
    closed = history.join(days.withColumn("valid_from", before), [key, modified])
    never = F.lit(None).cast("date")
    return (closed.withColumnRenamed(modified, "valid_to")
            .unionByName(current.where(F.col(key).isNotNull()).join(last, key, "left")
                         .withColumn("valid_to", never)))


def _in_years(rows: DataFrame, start: Column, end: Column, many: DataFrame) -> DataFrame:
    """Add ``_year``: one row per year that an interval covers for the keys of ``many``, else one."""
    least, most = F.col("_least"), F.col("_most")
    years = F.sequence(F.greatest(F.coalesce(F.year(start), least), least),
                       F.greatest(F.least(F.coalesce(F.year(end), most), most), least))
    return (rows.join(many, "_key", "left")
            .withColumn("_year", F.explode(F.when(least.isNull(), F.array(F.lit(0))).otherwise(years)))
            .drop("_least", "_most"))


def history_join(left: DataFrame, right: DataFrame, key: str, left_days: tuple[str, str],
                 right_days: tuple[str, str], left_columns: dict[str, str],
                 right_columns: dict[str, str], long_history: int = LONG_HISTORY) -> DataFrame:
    """One row per pair of rows with the same key that share a day, repeats removed.

    Returns the key, ``from_date`` (first shared day), ``to_date`` (day after the last one) and the
    columns named by the two maps, renamed as they say.  Intervals are half-open; a NULL start is
    the beginning of time and a NULL end is open.  NULL keys match nothing.

    Keys join as they are.  Only the intervals of keys with a long history are cut into years, so
    that rows meet only in the year in which their shared days begin and no task compares all
    versions of such a key.
    """
    def prepared(df: DataFrame, days: tuple[str, str], columns: dict[str, str], side: str) -> DataFrame:
        return df.where(F.col(key).isNotNull() & F.coalesce(F.col(days[0]) < F.col(days[1]), F.lit(True))
                        ).select(F.col(key).alias("_key"), F.col(days[0]).alias(f"_{side}from"),
                                 F.col(days[1]).alias(f"_{side}to"),
                                 *[F.col(c).alias(new) for c, new in columns.items()]).distinct()

    a, b = prepared(left, left_days, left_columns, "a"), prepared(right, right_days, right_columns, "b")
    spans = a.select("_key", F.col("_afrom").alias("d")).unionByName(b.select("_key", F.col("_bfrom").alias("d")))
    many = (spans.groupBy("_key").agg(F.count("*").alias("n"), F.coalesce(F.min(F.year("d")), F.lit(1))
                                      .alias("_least"), F.coalesce(F.max(F.year("d")), F.lit(1)).alias("_most"))
            .where(F.col("n") > long_history).drop("n"))
    first = F.greatest("_afrom", "_bfrom")
    pairs = (_in_years(a, F.col("_afrom"), F.col("_ato"), many)
             .join(_in_years(b, F.col("_bfrom"), F.col("_bto"), many), ["_key", "_year"])
             .where(F.coalesce(F.col("_afrom") < F.col("_bto"), F.lit(True))
                    & F.coalesce(F.col("_bfrom") < F.col("_ato"), F.lit(True))))
    once = (F.col("_year") == 0) | (F.col("_year") == F.coalesce(F.year(first), F.col("_year")))
    shared = pairs.where(once).select(
        F.col("_key").alias(key), first.alias("from_date"), F.least("_ato", "_bto").alias("to_date"),
        *left_columns.values(), *right_columns.values())
    return shared.distinct()
