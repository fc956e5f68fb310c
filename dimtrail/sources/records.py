"""Batches given as in-memory records (a list of dicts), as small interactive callers pass them.

Large batches arrive as files or tables; this is only for records already held by the caller.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_SCHEMA = StructType([StructField("seq", LongType()), StructField("CustomerID", LongType()),
                           StructField("Name", StringType()), StructField("Address", StringType())])


def batch_from_records(spark: SparkSession, records: Iterable[Mapping[str, object]],
                       schema: StructType = BATCH_SCHEMA) -> DataFrame:
    """A batch DataFrame from records, with a declared schema and list order kept as ``seq``.

    A list has an order and a DataFrame does not, so the position of each record becomes its
    delivery number; an empty list gives an empty batch (a no-op merge) instead of failing.
    """
    names = [f.name for f in schema.fields]
    rows = []
    for i, r in enumerate(records, start=1):
        lower = {k.lower(): v for k, v in r.items()}
        rows.append(tuple(i if n == "seq" and "seq" not in lower else lower.get(n.lower())
                          for n in names))
    return spark.createDataFrame(rows, schema)
