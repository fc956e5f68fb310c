"""Count changes per day from the feed read as a stream, and set late deliveries aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from dimtrail.session import checkpointed
from dimtrail.sinks.table_log import APPEND, TableLog, commit_together, stage_together
from dimtrail.sources.tables import FEED_SCHEMA
from dimtrail.streaming.apply import batch_tag

COUNTS_SCHEMA = StructType([StructField("change_date", DateType()), StructField("on_time", LongType()),
                            StructField("late", LongType())])


def each_delivery_once(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries, whichever micro-batches carry them.

    Spark keeps the numbers seen so far in the stream's state, dealt to tasks by their hash.  A
    repeat may come at any time, so none is forgotten.
    """
    return stream.dropDuplicates(["seq"])


class DailyCounter:
    """A ``foreachBatch`` function that adds each micro-batch's counts to a stored table.

    A delivery is late if it was changed more than ``hours`` before its load's day began; late ones
    also go to the table ``late``.  Both tables take a micro-batch in one step and only once.
    """

    def __init__(self, spark: SparkSession, location: str, hours: int = 48):
        self.counts = TableLog(spark, f"{location}/counts", COUNTS_SCHEMA)
        self.late = TableLog(spark, f"{location}/late", FEED_SCHEMA, sealed_by=self.counts)
        self.hours = hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        if tag in self.counts.tags():
            return
        deadline = F.col("load_date").cast("timestamp_ntz") - F.expr(f"INTERVAL {self.hours} HOURS")
        # Read by the tables' session: a stream with state plans without adaptive execution.
        rows = checkpointed(batch.withColumn("is_late", F.col("changed_at") < deadline), self.counts.spark)
        per_day = rows.groupBy(F.to_date("changed_at").alias("change_date")).agg(
            F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late"))
        late, counts = stage_together([(self.late, rows.where("is_late")), (self.counts, per_day)])
        commit_together((self.late, APPEND, late), (self.counts, APPEND, counts), (tag,))

    def by_day(self) -> DataFrame:
        """On-time and late deliveries per day of change so far."""
        return self.counts.read().groupBy("change_date").agg(
            F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
