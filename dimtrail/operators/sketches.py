"""Approximate profiles of the feed and the dimension for capacity and skew planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(deliveries: DataFrame, key: str = "Customer_id", min_share: float = 0.01
               ) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-NULL-key rows, with counts and shares.

    Counts come from a grouped count that Spark combines map-side, so a hot key never ships
    more than one partial count per task; the total is a cross join with a one-row aggregate
    (broadcast, size one).  The counts are exact, which satisfies any error bound.
    """
    keyed = deliveries.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("deliveries"))
    total = keyed.agg(F.count(F.lit(1)).cast("double").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select(key, "deliveries", (F.col("deliveries") / F.col("_total")).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))


def approx_distinct_per_group(rows: DataFrame, group: str, value: str,
                              rsd: float = 0.01, out: str = "keys") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per ``group``.

    ``rsd`` is the relative standard deviation; 0.01 keeps a 5% bound five deviations away.
    """
    return rows.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(out))


def length_quantiles(dim: DataFrame, start: str = "Start_date", end: str = "End_date",
                     probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of closed version lengths in days (rank error <= 1/accuracy)."""
    lengths = dim.where(F.col(end).isNotNull()).select(
        F.datediff(F.col(end), F.col(start)).alias("_days"))
    qs = lengths.agg(F.percentile_approx("_days", list(probabilities), accuracy).alias("_q"))
    return qs.select(F.posexplode("_q").alias("_i", "days")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]),
                     F.col("_i") + 1).alias("q"),
        F.col("days").cast("double").alias("days"))
