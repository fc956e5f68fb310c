"""Data-quality checks on the feed and the stored dimensions.

All checks are aggregations (partial aggregation before the shuffle), so a hot key costs no
more than any other.  Per-key ordering uses the two-level ``with_previous`` primitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.functions.columns import is_true, same_values
from dimtrail.operators.timeline import with_previous


def feed_load_report(feed: DataFrame, load_col: str = "load_date", delivery_id: str = "seq",
                     key: str = "CustomerID") -> DataFrame:
    """Per load: rows, deliveries, repeats and NULL/empty counts over deliveries.

    Copies of a delivery are equal rows, so one hash aggregation on the whole row collapses
    them (counting them); a tiny aggregation per load then produces the report.
    """
    per_delivery = (feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
                    .select("_copies", load_col, F.col(key).alias("_key"),
                            F.col("Name").alias("_name"), F.col("Address").alias("_addr")))
    empty = (F.col("_name") == "") | (F.col("_addr") == "")
    return (per_delivery.groupBy(load_col).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_key").isNull()).alias("null_keys"),
        F.count_if(F.col("_name").isNull()).alias("null_names"),
        F.count_if(F.col("_addr").isNull()).alias("null_addresses"),
        F.count_if(F.coalesce(empty, F.lit(False))).alias("empty_text"),
        F.countDistinct("_key").alias("keys"))
        .select(load_col, F.col("rows").cast("bigint").alias("rows"), "deliveries",
                (F.col("rows") - F.col("deliveries")).cast("bigint").alias("repeated"),
                "null_keys", "null_names", "null_addresses", "empty_text", "keys"))


def repeated_keys_per_load(deliveries: DataFrame, key: str = "Customer_id",
                           load_col: str = "load_date", order: str = "seq") -> DataFrame:
    """Keys named more than once in a load, with their first and last delivery numbers."""
    return (deliveries.where(F.col(key).isNotNull())
            .groupBy(load_col, key)
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min(order).alias("first_seq"),
                 F.max(order).alias("last_seq"))
            .where(F.col("deliveries") >= 2))


def late_deliveries(deliveries: DataFrame, key: str = "Customer_id",
                    order: Sequence[str] = ("load_date", "seq"), time_col: str = "changed_at",
                    bucket_rows: int = 1 << 16) -> DataFrame:
    """Deliveries whose change time is earlier than the key's preceding delivery's."""
    rows = deliveries.where(F.col(key).isNotNull())
    bucket = F.struct(F.col(order[0]), F.floor(F.col(order[-1]) / F.lit(bucket_rows)))
    prev = with_previous(rows, [key], order, [order[-1], time_col], bucket, prefix="prev_")
    return (prev.where(F.col("_has_prev") & (F.col(time_col) < F.col("prev_" + time_col)))
            .select(order[-1], key, *[c for c in order[:-1]], time_col,
                    F.col("prev_" + order[-1]).alias("prev_" + order[-1]),
                    F.col("prev_" + time_col).alias("prev_" + time_col)))


TYPE2_RULES = ("several_current", "null_flag", "open_not_current", "closed_but_current",
               "ends_before_start")


def type2_violations(dim: DataFrame, key: str = "Customer_id", start: str = "Start_date",
                     end: str = "End_date", current: str = "Is_current") -> DataFrame:
    """One row per (key, rule) with offending rows, counted; NULL keys form one 'null_key' row."""
    c = F.col(current)
    counts = dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(is_true(current)).alias("several_current"),
        F.count_if(c.isNull()).alias("null_flag"),
        F.count_if(F.col(end).isNull() & c.eqNullSafe(False)).alias("open_not_current"),
        F.count_if(F.col(end).isNotNull() & is_true(current)).alias("closed_but_current"),
        F.count_if(F.col(end) < F.col(start)).alias("ends_before_start"))
    keyed = counts.where(F.col(key).isNotNull())
    stacked = keyed.select(key, F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows"))
        for r in TYPE2_RULES])).alias("_v")).select(key, "_v.rule", "_v.n_rows")
    stacked = stacked.where(F.when(F.col("rule") == "several_current", F.col("n_rows") > 1)
                            .otherwise(F.col("n_rows") > 0))
    nulls = (counts.where(F.col(key).isNull())
             .select(key, F.lit("null_key").alias("rule"), F.col("_all").cast("bigint")
                     .alias("n_rows")))
    return stacked.unionByName(nulls)


def duplicate_keys(dim: DataFrame, key: str = "Customer_id") -> DataFrame:
    """Non-NULL keys stored more than once, with their row counts."""
    return (dim.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def reconcile_current(type2: DataFrame, current: DataFrame, key: str = "Customer_id",
                      attributes: Sequence[str] = ("Name", "Address"),
                      flag: str = "Is_current") -> DataFrame:
    """Keys whose open Type 2 version and Type 4 current row disagree, with a status."""
    def side(df, tag):
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias(f"_n{tag}"),
                     F.first(F.struct(*attributes)).alias(f"_v{tag}")))
    left = side(type2.where(is_true(flag)), "2")
    right = side(current, "4")
    j = left.join(right, on=key, how="full_outer")
    same = same_values([F.col(f"_v2.{a}") for a in attributes],
                       [F.col(f"_v4.{a}") for a in attributes])
    status = (F.when((F.col("_n2") > 1) | (F.col("_n4") > 1), "ambiguous")
              .when(F.col("_n4").isNull(), "only_scd2")
              .when(F.col("_n2").isNull(), "only_scd4")
              .when(~same, "differs"))
    return j.select(key, status.alias("status")).where(F.col("status").isNotNull())


def version_counts(dim: DataFrame, key: str = "Customer_id", attribute: str = "Address",
                   start: str = "Start_date") -> DataFrame:
    """Per key: versions stored, distinct non-NULL values of ``attribute``, first/last start."""
    return (dim.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct(attribute).alias("addresses"),
                 F.min(start).alias("first_start"), F.max(start).alias("last_start")))
