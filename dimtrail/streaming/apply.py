"""Apply the change feed from a stream, one micro-batch at a time, with ``foreachBatch``.

Each micro-batch:

1. keeps one row per delivery and drops deliveries already applied, using a ledger of
   applied deliveries (a ``TableLog`` appended once per micro-batch);
2. merges the new deliveries into the table or, if one of them comes late, recomputes the parts
   they touch from the base table and every applied delivery of those parts, so a key's rows
   apply in (load_date, seq) order whichever micro-batch carried them, and effective dates are
   load dates, never the clock;
3. stages what changes of the table and commits it tagged with the micro-batch id.

The tables, the ledger and a copy of the base table are stored in parts by key (``KeyParts``).  A
micro-batch reads and writes only the parts of the keys it names.

Progress is checkpointed by Structured Streaming; a micro-batch replayed after a restart
finds its tag committed and is skipped, and a micro-batch interrupted between the ledger and
table commits reuses the ledger rows it already recorded.  Applying deliveries never takes rows
away from a part, so a part that is written again is never left without rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimtrail.operators.type2 import type2_parts
from dimtrail.operators.type3 import type3_parts
from dimtrail.operators.type4 import type4_parts
from dimtrail.plans.incremental import Type2Store
from dimtrail.sinks.key_parts import KeyParts
from dimtrail.sinks.table_log import (APPEND, REPLACE, REPLACE_PARTS, TableLog, commit_together,
                                      part_name, stage_split)
from dimtrail.sources.feed import dedupe_deliveries
from dimtrail.sources.tables import FEED_SCHEMA

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
KEY = "Customer_id"
FEED_ORDER = ("load_date", "seq")
LEDGER_SCHEMA = StructType([f for f in FEED_SCHEMA.fields if f.name != "CustomerID"]
                           + [FEED_SCHEMA["CustomerID"]])


def _ledger_rows(batch: DataFrame) -> DataFrame:
    return dedupe_deliveries(batch).select(*[f.name for f in LEDGER_SCHEMA.fields])


def _as_batch(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "load_date", F.col("CustomerID").alias(KEY), "Name", "Address")


@dataclass
class _Step:
    tag: str
    new: DataFrame      # deliveries first applied in this micro-batch
    parts: set[str]     # parts that hold their keys
    late: bool          # whether one may come before a delivery of its key that was applied earlier


def batch_tag(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch by its stream and number.

    A stream keeps its id in its checkpoint, so a restart finds what it committed, and another
    stream, whose numbers start at 0 again, never passes for it.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"batch:{stream or 'direct'}:{batch_id}"


class FeedApplier:
    """Shared micro-batch bookkeeping; subclasses say how affected parts are rebuilt.

    ``before`` is the copy of the base table.  It and the ledger hold customers' data too, so whoever
    erases a customer from the table must erase them there.
    """

    def __init__(self, base: DataFrame, ledger: TableLog, parts: KeyParts):
        self.base, self.ledger, self.parts = base, ledger, parts
        self.before = TableLog(ledger.spark, f"{ledger.location}/before", base.schema)

    def _step(self, batch: DataFrame, batch_id: int) -> _Step:
        tag = batch_tag(batch, batch_id)
        self.parts.lay_out(self.before, KEY, self.base)
        self.parts.lay_out(self.ledger, "CustomerID")
        recorded = [c for c in self.ledger.commits() if c.tag == tag]
        if recorded:
            paths = recorded[0].paths
            touched = self.parts.touched(self.ledger.read_paths(paths), "CustomerID")
        else:
            paths = self._stage_new(batch)
            self.ledger.commit(APPEND, paths, tag)
            touched = {part_name(p) for p in paths}
        new = _as_batch(self.ledger.read_paths(paths))
        earlier = self._applied(touched, but=paths)
        # Another stream may have rebuilt parts with what an interrupted micro-batch had recorded.
        late = bool(recorded) or (bool(earlier) and self._any_late(
            new, _as_batch(self.ledger.read_paths(earlier))))
        return _Step(tag, new, touched, late)

    def _applied(self, parts: set[str], but: Sequence[str] = ()) -> list[str]:
        return [p for p in self.ledger.snapshot_paths() if part_name(p) in parts and p not in but]

    def _stage_new(self, batch: DataFrame) -> list[str]:
        """Write the deliveries of a micro-batch that were not applied before to the ledger's parts."""
        paths = self.ledger.stage_parts(_ledger_rows(batch), self.parts.of("CustomerID"))
        # Copies of a delivery name the same key, so its part tells whether it was applied.
        earlier = self._applied({part_name(p) for p in paths})
        if not earlier:
            return paths
        # A semi join the small side can be broadcast into: the ledger is not shuffled.
        rows = self.ledger.read_paths(paths)
        seen = (self.ledger.read_paths(earlier).select("seq")
                .join(rows.select("seq"), on="seq", how="left_semi"))
        if seen.isEmpty():
            return paths
        return self.ledger.stage_parts(rows.join(seen, on="seq", how="left_anti"),
                                       self.parts.of("CustomerID"))

    @staticmethod
    def _any_late(new: DataFrame, earlier: DataFrame) -> bool:
        order = F.struct(*FEED_ORDER)
        both = (new.select(KEY, order.alias("_new"), F.lit(None).cast("struct<load_date:date,seq:bigint>")
                           .alias("_old"))
                .unionByName(earlier.select(KEY, order.alias("_old")), allowMissingColumns=True))
        ends = (both.where(F.col(KEY).isNotNull()).groupBy(KEY)
                .agg(F.min("_new").alias("_new"), F.max("_old").alias("_old")))
        return not ends.where(F.col("_new") < F.col("_old")).isEmpty()

    def _to_merge(self, s: _Step, table: TableLog) -> tuple[DataFrame, DataFrame]:
        """Rows and deliveries whose merge brings the touched parts of ``table`` up to date.

        Usually these are the stored rows and the new deliveries.  After a late delivery the touched
        parts start again from the base table and take all their applied deliveries: both are stored in
        the same parts, so no row has to look for its key.
        """
        if not s.late:
            return table.read(s.parts), s.new
        return self.before.read(s.parts), _as_batch(self.ledger.read(s.parts))


class Type2StreamApplier(FeedApplier):
    """Keeps a Type 2 table equal to applying every delivery seen so far in order.

    The table is a ``Type2Store``: rows that can no longer change are appended, current rows
    are replaced.  When every new delivery of a key comes after the key's deliveries applied
    before (the usual case), the micro-batch is an ordinary merge of its new deliveries into
    the current rows.  When some arrive late, the touched parts are rebuilt from the base
    table and all their applied deliveries, settled and current rows alike.
    """

    def __init__(self, base: DataFrame, table: Type2Store, ledger: TableLog,
                 parts: KeyParts = KeyParts()):
        super().__init__(base, ledger, parts)
        self.table = table

    def _stage(self, rows: DataFrame) -> list[list[str]]:
        """Stage rows for the settled and the current part of the store."""
        current = F.col("Is_current").eqNullSafe(True).cast("int")
        return stage_split([self.table.settled, self.table.current], rows, current,
                           self.parts.of(KEY))

    def _commit(self, mode: str, rows: DataFrame, tag: str) -> None:
        settled, current = self._stage(rows)
        commit_together((self.table.settled, mode, settled),
                        (self.table.current, REPLACE_PARTS, current), (tag,))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        if tag in self.table.tags():
            return
        if self.table.exists():
            for log in (self.table.settled, self.table.current):
                self.parts.lay_out(log, KEY)
        else:
            settled, current = self._stage(self.base)
            commit_together((self.table.settled, REPLACE, settled),
                            (self.table.current, REPLACE, current), ("initial",))
        s = self._step(batch, batch_id)
        merged = type2_parts(*self._to_merge(s, self.table.current), order_by=FEED_ORDER,
                             effective_col="load_date", strict=False)
        self._commit(REPLACE_PARTS if s.late else APPEND,
                     merged.stored.unionByName(merged.all_versions()), tag)


class Type3StreamApplier(FeedApplier):
    """Keeps a Type 3 table equal to applying every delivery seen so far in order."""

    def __init__(self, base: DataFrame, table: TableLog, ledger: TableLog,
                 parts: KeyParts = KeyParts()):
        super().__init__(base, ledger, parts)
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_tag(batch, batch_id) in self.table.tags():
            return
        self.parts.lay_out(self.table, KEY, self.base)
        s = self._step(batch, batch_id)
        merged = type3_parts(*self._to_merge(s, self.table), order_by=FEED_ORDER)
        self.table.commit(REPLACE_PARTS, self.table.stage_parts(merged.table(), self.parts.of(KEY)), s.tag)


class Type4StreamApplier(FeedApplier):
    """Keeps the Type 4 current table and the history the feed adds up to date.

    ``feed_history`` holds only rows the feed archived (the stored history is never
    touched).  When deliveries arrive in order per key, what they archive is appended; after a
    late delivery the feed rows of the parts that its micro-batch touches are written anew.
    History is committed before current.
    """

    def __init__(self, base_current: DataFrame, current: TableLog, feed_history: TableLog,
                 ledger: TableLog, parts: KeyParts = KeyParts()):
        super().__init__(base_current, ledger, parts)
        self.current, self.history = current, feed_history

    def whole_history(self, stored: DataFrame) -> DataFrame:
        """The history stored before the stream began, and what the stream has added."""
        return stored.unionByName(self.history.read())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch, batch_id)
        if tag in self.current.tags():
            return
        self.parts.lay_out(self.current, KEY, self.base)
        self.parts.lay_out(self.history, KEY)
        s = self._step(batch, batch_id)
        parts = type4_parts(*self._to_merge(s, self.current), order_by=FEED_ORDER,
                            effective_col="load_date")
        if tag in self.history.tags():
            current = self.current.stage_parts(parts.current(), self.parts.of(KEY))
        else:
            archived, current = stage_split([self.history, self.current], parts.rows,
                                            F.col(parts.modified).isNull().cast("int"), self.parts.of(KEY))
            self.history.commit(REPLACE_PARTS if s.late else APPEND, archived, tag)
        self.current.commit(REPLACE_PARTS, current, tag)


def run_stream(spark: SparkSession, feed_stream: DataFrame, applier, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Start the stream with ``applier`` as its ``foreachBatch`` function.

    With ``available_now`` the query processes what is available (in several micro-batches
    when the source limits batch size) and stops; otherwise it keeps running.

    State, if the stream has any, is kept in RocksDB on the executors' disks, in as many parts as
    the cluster has cores.  Every part costs each micro-batch several files, and a stream keeps the
    number it began with.
    """
    w = (feed_stream.writeStream.foreachBatch(applier)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    conf = feed_stream.sparkSession.conf
    settings = STATE_CONF | {
        "spark.sql.shuffle.partitions": str(max(2, spark.sparkContext.defaultParallelism))}
    before = {k: conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            conf.set(k, v)
        return w.start()   # the stream takes a copy of the settings
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The change feed arriving as Parquet files in ``landing``, read with its schema."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))
