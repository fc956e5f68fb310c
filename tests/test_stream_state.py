"""A stream's state lies in as many parts as the cluster has cores, not as shuffles have partitions."""

from dimtrail.streaming.apply import run_stream
from dimtrail.streaming.daily_counts import DailyCounter, each_delivery_once
from dimtrail.sources.tables import FEED_SCHEMA
from tests.compare import assert_same_rows


def test_state_has_few_parts(spark, work_dir):
    rows = spark.range(40).selectExpr(
        "id % 5 AS CustomerID", "'n' AS Name", "'a' AS Address", "id % 30 AS seq",
        "DATE '2024-01-05' AS load_date",
        "IF(id % 30 < 10, TIMESTAMP_NTZ '2024-01-01 00:00:00', TIMESTAMP_NTZ '2024-01-04 00:00:00') AS changed_at")
    rows.select(*FEED_SCHEMA.fieldNames()).repartition(3).write.parquet(f"{work_dir}/landing")
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(f"{work_dir}/landing"))
    counter, name = DailyCounter(spark, f"{work_dir}/counts"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    try:
        query = run_stream(spark, each_delivery_once(stream), counter, f"{work_dir}/checkpoint")
        assert spark.conf.get(name) == "50"
        query.awaitTermination()
    finally:
        spark.conf.set(name, before)
    cores = spark.sparkContext.defaultParallelism
    assert {p["stateOperators"][0]["numStateStoreInstances"] for p in query.recentProgress} == {cores}
    assert_same_rows([(str(r[0]), r[1], r[2]) for r in counter.by_day().collect()],
                     [("2024-01-01", 0, 10), ("2024-01-04", 20, 0)], "counts")
