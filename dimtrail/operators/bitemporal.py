"""A history over two time axes: when a change happened, and from when on it was known.

A delivery is valid from the day the source changed the row until the key's next change.  When a
late delivery arrives between two others, the end of the earlier one moves from that load on; its
old end stays on record as what was believed until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.operators.timeline import running_sum
from dimtrail.session import checkpointed

_OPEN = "DATE '9999-12-31'"   # stands for "without end" while ends are compared

#: Ends of the delivery ``p`` among those after it in its stretch, the nearest first.  Each one is
#: the next change from the later of the two loads on, until a nearer one arrives.
_ENDS = f"""aggregate(slice(members, i + 2, size(members)),
    struct({_OPEN} AS upto, cast(array() AS array<struct<valid_to: date, known_from: date, known_to: date>>)
           AS ends),
    (a, m) -> struct(least(a.upto, m.load) AS upto,
        if(greatest(m.load, p.load) < a.upto,
           concat(a.ends, array(struct(m.day AS valid_to, greatest(m.load, p.load) AS known_from,
                                       a.upto AS known_to))), a.ends) AS ends),
    a -> if(p.load < a.upto, concat(a.ends, array(struct(cast(NULL AS date) AS valid_to,
            p.load AS known_from, a.upto AS known_to))), a.ends))"""


def _later_least_load(rows: DataFrame) -> DataFrame:
    """Add ``later``: the smallest load among the key's changes after each row.

    Rows are ordered within one day of one key; the days of a key are then ordered among
    themselves, so no task sorts the whole history of a hot key.  Both go from the last row to the
    first: a smallest value so far is carried along, one of all rows to come is sought anew for each row.
    """
    after = (Window.partitionBy("key", "day").orderBy(F.desc("changed_at"), F.desc("seq"))
             .rowsBetween(Window.unboundedPreceding, -1))
    days = rows.groupBy("key", "day").agg(F.min("load").alias("least"))
    later_days = (Window.partitionBy("key").orderBy(F.desc("day"))
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("key", "day", F.min("least").over(later_days).alias("later_days"))
    return (rows.withColumn("same_day", F.min("load").over(after)).join(days, ["key", "day"])
            .withColumn("later", F.least("same_day", "later_days")).drop("same_day", "later_days"))


def bitemporal_history(deliveries: DataFrame, key: str = "Customer_id",
                       attributes: tuple[str, ...] = ("Name", "Address"), order: str = "seq",
                       changed: str = "changed_at", load: str = "load_date") -> DataFrame:
    """One row per delivery and end it ever had, with valid_from, valid_to, known_from, known_to.

    On day X the known deliveries of a key are those loaded by X, in the order of ``changed`` and
    ``order``; each is valid until the next one.  Ends on the delivery's own day are left out.
    Intervals are half-open and NULL means without end.  ``order`` identifies a delivery; those
    without a key stand alone.

    A delivery is in turn if none that changed later was loaded earlier.  Those in turn cut a key's
    deliveries into stretches, and a new end always comes from the same stretch or the next one in
    turn.  So the work grows with the number of late deliveries in a row, not with a key's history.
    """
    rows = deliveries.select(F.col(key).alias("key"), F.col(order).alias("seq"),
                             F.col(changed).alias("changed_at"), F.to_date(changed).alias("day"),
                             F.col(load).alias("load"))
    turned = _later_least_load(checkpointed(rows.where("key IS NOT NULL"))).withColumn(
        "in_turn", F.coalesce(F.col("later") >= F.col("load"), F.lit(True)).cast("int"))
    numbered = running_sum(turned, ["key"], ["changed_at", "seq"], "in_turn", F.col("day"), "stretch")
    # The one in turn that begins a stretch also ends the stretch before.
    member = F.struct("changed_at", "seq", "day", "load", F.lit(False).alias("ends"))
    closing = F.struct("changed_at", "seq", "day", "load", F.lit(True).alias("ends"))
    both = numbered.select("key", F.explode(F.when(F.col("in_turn") == 1, F.array(
        F.struct("stretch", member.alias("m")),
        F.struct((F.col("stretch") - 1).alias("stretch"), closing.alias("m")))).otherwise(
        F.array(F.struct("stretch", member.alias("m"))))).alias("s")).select("key", "s.*")
    stretches = both.groupBy("key", "stretch").agg(F.sort_array(F.collect_list("m")).alias("members"))
    ends = (stretches.select("members", F.posexplode("members").alias("i", "p")).where("NOT p.ends")
            .select(F.col("p.seq").alias("seq"), F.explode(F.expr(_ENDS)).alias("e"))
            .groupBy("seq", "e.valid_to")   # the same end may come from several deliveries of a day
            .agg(F.min("e.known_from").alias("known_from"), F.max("e.known_to").alias("known_to")))
    named = deliveries.select(F.col(order), F.col(key), *attributes, F.to_date(changed).alias("valid_from"),
                              F.col(load).alias("_load"))
    keyed = (named.where(F.col(key).isNotNull()).join(ends.withColumnRenamed("seq", order), order)
             .where("valid_to IS NULL OR valid_to > valid_from")
             .withColumn("known_to", F.expr(f"nullif(known_to, {_OPEN})")))
    alone = (named.where(F.col(key).isNull()).withColumn("known_from", F.col("_load"))
             .withColumn("valid_to", F.lit(None).cast("date"))
             .withColumn("known_to", F.lit(None).cast("date")))
    columns = [order, key, *attributes, "valid_from", "valid_to", "known_from", "known_to"]
    return keyed.select(columns).unionByName(alone.select(columns))
