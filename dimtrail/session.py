"""Session settings the operators are designed around."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the merge plans: adaptive execution picks broadcast versus
# shuffle joins from measured sizes and splits skewed join partitions of hot keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "dimtrail", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``shuffle_partitions``, Spark's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs stage results and keep their commit logs below it, so it must be a location every
    executor can reach (HDFS, object store, shared mount).  It is read from the session.  Only
    a session that runs in one process, where every folder is shared, gets a new one if unset.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc._jsc.sc().isLocal():
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        d = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def checkpointed(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """The rows of ``df`` as a table in the shared folder: computed once, lineage cut.

    Unlike a cached result it outlives lost executors, and its files tell the planner its size.
    ``reader`` is the session that goes on with the rows, if not that of ``df``.
    """
    path = f"{shared_work_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
