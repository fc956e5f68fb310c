"""Jobs that change stored tables: one load per commit, safe replaces, Type 4 publishing.

Tables are ``TableLog`` locations (see ``dimtrail.sinks.table_log``).  Every job reads one
committed snapshot, computes the next state with the operators, stages it completely and only
then commits, tagging the commit with the load it applied.  Rerunning a job after a failure
skips loads whose tag is committed and ignores half-written output, so each load is applied
exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimtrail.operators.numbering import numbered
from dimtrail.operators.timeline import EFF, END, version_ends
from dimtrail.operators.type2 import Type2Parts, type2_parts
from dimtrail.operators.type3 import apply_type3_changes, type3_merge
from dimtrail.operators.type4 import Type4Parts, apply_type4_changes, type4_parts
from dimtrail.sinks.table_log import (APPEND, ENDED_BY, REPLACE, REPLACE_ROWS, TableLog,
                                      commit_together, stage_folders, stage_split, stage_together)
from dimtrail.sources.csv_lines import parse_csv_lines
from dimtrail.sources.feed import feed_batch
from dimtrail.sources.tables import (TYPE2_SCHEMA, TYPE3_SCHEMA, TYPE4_CURRENT_SCHEMA,
                                     TYPE4_HISTORY_SCHEMA)

ATTRIBUTES = ("Name", "Address")
CSV_ORDER = ("file_name", "line_no")
NUMBERED_TYPE2_SCHEMA = StructType([StructField("version_key", LongType()), *TYPE2_SCHEMA.fields])


def load_tag(load_date: dt.date) -> str:
    return f"load:{load_date.isoformat()}"


def feed_loads(feed: DataFrame, load_col: str = "load_date") -> list[dt.date]:
    """The distinct load dates of the feed, in order.

    Only the list of loads reaches the driver (one value per load, not per row).
    """
    return sorted(r[0] for r in feed.select(load_col).distinct().collect())


class Type2Store:
    """A Type 2 table kept as two logs under one location.

    ``settled`` holds rows that never change again (closed versions and rows with a NULL
    current flag) and only grows by appends; ``current`` holds the open versions and is
    replaced per commit.  A load therefore rewrites one row per key, not the whole history,
    and appends the versions it closes.  The table is the union of both.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType = TYPE2_SCHEMA):
        self.location = location.rstrip("/")
        self.current = TableLog(spark, f"{self.location}/current", schema)
        self.settled = TableLog(spark, f"{self.location}/settled", schema, sealed_by=self.current)

    def exists(self) -> bool:
        return self.current.exists()

    def tags(self) -> set[str]:
        """Loads whose commit completed."""
        return self.current.tags()

    def read(self) -> DataFrame:
        return self.settled.read().unionByName(self.current.read())

    def stage(self, df: DataFrame) -> str:
        return self.current.stage(df)

    def create(self, initial: DataFrame, tag: str = "initial") -> None:
        if self.exists():
            return
        is_cur = F.col("Is_current").eqNullSafe(True)
        closed, open_ = stage_together([(self.settled, initial.where(~is_cur)),
                                        (self.current, initial.where(is_cur))])
        commit_together((self.settled, REPLACE, closed), (self.current, REPLACE, open_), (tag,))

    def commit_merge(self, batch: DataFrame, tags: tuple[str, ...], **merge_options) -> None:
        """Merge ``batch`` into the current rows; append what closes, replace what stays open.

        Both outputs are staged from one snapshot of the current rows and committed in one
        step, so readers see the table before or after the merge and never a mixture.
        """
        self.commit_parts(type2_parts(self.current.read(), batch, **merge_options), tags)

    def commit_parts(self, parts: Type2Parts, tags: tuple[str, ...]) -> None:
        """Commit a merge of the current rows, written in one job."""
        # The store merges current rows only, so all rows that are not current now have just closed.
        rows = parts.stored.unionByName(parts.all_versions())
        closed, open_ = stage_split([self.settled, self.current], rows, F.col("Is_current").cast("int"))
        commit_together((self.settled, APPEND, closed), (self.current, REPLACE, open_), tags)


def type2_table(spark: SparkSession, location: str) -> Type2Store:
    return Type2Store(spark, location)


def type3_table(spark: SparkSession, location: str) -> TableLog:
    return TableLog(spark, location, TYPE3_SCHEMA)


def type4_tables(spark: SparkSession, current_location: str, history_location: str
                 ) -> tuple[TableLog, TableLog]:
    current = TableLog(spark, current_location, TYPE4_CURRENT_SCHEMA)
    return current, TableLog(spark, history_location, TYPE4_HISTORY_SCHEMA, sealed_by=current)


def commit_type4(current: TableLog, history: TableLog, parts: Type4Parts, tags: tuple[str, ...]
                 ) -> None:
    """Append archived rows and replace the current table in one step.

    Loads whose history rows were appended on their own before are not archived again.
    """
    if set(tags) <= history.tags():
        current.commit(REPLACE, [current.stage(parts.current())], tags=tags)
    else:
        archived, rows = stage_split([history, current], parts.rows,
                                     F.col(parts.modified).isNull().cast("int"))
        commit_together((history, APPEND, archived), (current, REPLACE, rows), tags)


def create_table(table: TableLog | Type2Store, initial: DataFrame, tag: str = "initial"
                 ) -> None:
    """Commit ``initial`` as the table's first version unless the table already exists."""
    if isinstance(table, Type2Store):
        table.create(initial, tag)
    elif not table.exists():
        table.replace(initial, tag)


# ---------------------------------------------------------------- Type 2


def merge_load_type2(table: Type2Store, feed: DataFrame, load_date: dt.date,
                     effective_date: dt.date | None = None) -> bool:
    """Apply one load to the Type 2 table and commit it; False when already committed."""
    tag = load_tag(load_date)
    if tag in table.tags():
        return False
    batch = feed_batch(feed, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",), load_date=load_date)
    table.commit_merge(batch, (tag,), effective_date=effective_date or load_date)
    return True


def merge_loads_type2(table: Type2Store, feed: DataFrame, loads: list[dt.date]) -> None:
    """Apply consecutive loads in order as one commit that records every load's tag.

    The loads are applied with the set-based replay (each row takes effect on its load
    date), which equals applying them one after another; the commit makes all of them
    visible at once, so no load is ever partly visible.
    """
    first, last = min(loads), max(loads)
    rows = feed.where((F.col("load_date") >= F.lit(first)) & (F.col("load_date") <= F.lit(last)))
    batch = feed_batch(rows, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",),
                       order_by=("load_date", "seq"))
    table.commit_merge(batch, tuple(load_tag(d) for d in loads), order_by=("load_date", "seq"),
                       effective_col="load_date")


def _pending_loads(done: set[str], loads: list[dt.date], stop_after: dt.date | None
                   ) -> list[dt.date]:
    committed = [d for d in loads if load_tag(d) in done]
    pending = [d for d in loads if load_tag(d) not in done]
    if committed and pending and min(pending) < max(committed):
        raise RuntimeError(f"load {min(pending)} is older than committed load {max(committed)}")
    if stop_after is not None:
        pending = [d for d in pending if d <= stop_after]
    return pending


def _in_groups(pending: list[dt.date], loads_per_commit: int):
    step = max(1, loads_per_commit)
    for i in range(0, len(pending), step):
        yield pending[i:i + step]


def _loads_batch(feed: DataFrame, loads: list[dt.date]) -> DataFrame:
    rows = feed.where((F.col("load_date") >= F.lit(min(loads)))
                      & (F.col("load_date") <= F.lit(max(loads))))
    return feed_batch(rows, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",),
                      order_by=("load_date", "seq"))


def _commit_each_load(closed: TableLog, current: TableLog, rows: DataFrame, loads: list[dt.date],
                      last_day: str) -> None:
    """Commit consecutive loads one by one to a table of current rows and the log of closed ones.

    One pass over the deliveries ``rows`` and the current rows prepares all loads.  It writes what
    each load opens and closes to folders of the load's own; an open row names the load that will end
    it.  So committing a load writes no rows, and current rows are written once per run, not per load.
    ``last_day`` is the column of closed rows that holds the day on which they closed.
    """
    key, never = ["Customer_id"], F.lit(None).cast("date")
    rows = rows.withColumn(EFF, F.col("load_date"))
    versions, first = version_ends(rows.where("Customer_id IS NOT NULL"), key, ["seq"])
    versions = versions.unionByName(rows.where("Customer_id IS NULL").withColumn(END, never))
    given = {"Start_date": F.col(EFF), "Is_current": F.lit(True), last_day: never}
    names = list(dict.fromkeys([*current.schema.names, last_day]))
    opened = versions.select(*[given.get(c, F.col(c)).alias(c) for c in names], EFF, END)
    stored = current.read()
    if last_day not in stored.columns:
        stored = stored.withColumn(last_day, never)
    stored = (stored.join(first.withColumnRenamed(EFF, END), on=key, how="left")
              .select(*names, never.alias(EFF), END))

    # A row is open from its load on, unless the same load ends it, and closed from the load that ends it.
    at_once = F.col(END).eqNullSafe(F.greatest(F.col(EFF), F.lit(loads[0])))
    states = F.array_compact(F.array(
        F.when(~at_once, F.struct(F.col(EFF).alias("day"), F.lit(1).alias("nth"), F.col(END).alias("until"))),
        F.when(F.col(END).isNotNull(), F.struct(F.col(END).alias("day"), F.lit(0).alias("nth"),
                                                never.alias("until")))))
    closes = F.col("_s.nth") == 0
    changed = {last_day: F.when(closes, F.col("_s.day")).otherwise(F.col(last_day)), "Is_current": ~closes}
    out = opened.unionByName(stored).withColumn("_s", F.explode(states)).select(
        *[changed.get(c, F.col(c)).alias(c) for c in names],
        F.concat(F.lit("load:"), F.col("_s.until").cast("string")).alias(ENDED_BY),
        F.coalesce(F.col("_s.day").cast("string"), F.lit("stored")).alias("_load"), F.col("_s.nth").alias("_table"))
    folders = stage_folders(current, out, ["_load", "_table"])
    done = closed.tags()   # loads whose closed rows were appended on their own before
    commit, mode = None, REPLACE
    for day in loads:
        tag = load_tag(day)
        old, new = ([p for p in folders if f"/_load={day}/_table={i}" in p] for i in (0, 1))
        if mode == REPLACE:
            new += [p for p in folders if "/_load=stored/" in p]
        if tag in done:
            commit = current.commit(mode, new, tags=(tag,), after=commit)
        else:
            commit = commit_together((closed, APPEND, old), (current, mode, new), (tag,), commit)
        mode = REPLACE_ROWS


def apply_loads_type2(table: Type2Store, feed: DataFrame, loads: Iterable[dt.date] | None = None,
                      stop_after: dt.date | None = None, loads_per_commit: int = 1
                      ) -> list[dt.date]:
    """Apply loads in load-date order and commit them; returns the loads applied now.

    Each commit records the loads it applied; with ``loads_per_commit`` above one a commit
    carries that many consecutive loads (fewer Spark jobs for a backfill, same result).
    Loads already committed are skipped.  A pending load older than the newest committed
    load would be applied out of order, so it raises instead.  ``stop_after`` ends the run
    after committing that load; a commit never extends past it.
    """
    loads = sorted(loads) if loads is not None else feed_loads(feed)
    pending = _pending_loads(table.tags(), loads, stop_after)
    if loads_per_commit > 1:
        for group in _in_groups(pending, loads_per_commit):
            merge_loads_type2(table, feed, group)
    elif pending:
        _commit_each_load(table.settled, table.current, _loads_batch(feed, pending), pending, "End_date")
    return pending


def numbered_type2_table(spark: SparkSession, location: str, initial: DataFrame) -> Type2Store:
    """A Type 2 table whose versions carry lasting numbers, ``version_key``, from 1 without gaps."""
    table = Type2Store(spark, location, NUMBERED_TYPE2_SCHEMA)
    if not table.exists():
        table.create(numbered(initial, "version_key"))
    return table


def apply_loads_to_numbered(table: Type2Store, feed: DataFrame, stop_after: dt.date | None = None
                            ) -> list[dt.date]:
    """Apply loads to a numbered Type 2 table and commit each; returns the loads applied now.

    The versions that a load opens take the next numbers.  All pending loads are numbered in one
    pass, in load order, so a run that stops leaves neither gaps nor numbers given twice.
    """
    pending = _pending_loads(table.tags(), feed_loads(feed), stop_after)
    if pending:
        used = table.read().agg(F.max("version_key")).first()[0] or 0
        rows = numbered(_loads_batch(feed, pending), "version_key", used + 1,
                        [F.col("load_date"), F.col("seq")])
        _commit_each_load(table.settled, table.current, rows, pending, "End_date")
    return pending


def replace_with_merge(table: Type2Store, feed: DataFrame, load_date: dt.date,
                       effective_date: dt.date | None = None) -> DataFrame:
    """Merge one load into the Type 2 table it reads, replace it safely and re-read it.

    The merged result is staged in full before the commit, so the plan never reads a table
    it is overwriting and a failure leaves the previous version in place.
    """
    merge_load_type2(table, feed, load_date, effective_date)
    return table.read()


def csv_records(quarantine: TableLog, lines: DataFrame, tag: str) -> DataFrame:
    """Typed records of dropped CSV lines; malformed lines are added to ``quarantine``.

    They are added once per ``tag``, so a rerun neither loses nor repeats them.
    """
    records, rejects = parse_csv_lines(lines)
    if tag not in quarantine.tags():
        quarantine.append(rejects, tag)
    return records


def csv_drop_into_type2(table: Type2Store, quarantine: TableLog, lines: DataFrame,
                        load_date: dt.date, effective_date: dt.date | None = None) -> bool:
    """Quarantine the malformed lines of one day's CSV drop and merge the rest.

    The records apply in (file, line) order as one Type 2 batch; False when already committed.
    """
    tag = f"csv:{load_date.isoformat()}"
    if tag in table.tags():
        return False
    records = csv_records(quarantine, lines.where(F.col("load_date") == F.lit(load_date)), tag)
    table.commit_merge(records, (tag,), effective_date=effective_date or load_date,
                       order_by=CSV_ORDER)
    return True


# ---------------------------------------------------------------- Type 3


def merge_load_type3(table: TableLog, feed: DataFrame, load_date: dt.date) -> bool:
    tag = load_tag(load_date)
    if tag in table.tags():
        return False
    dim = table.read()
    batch = feed_batch(feed, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",), load_date=load_date)
    table.replace(type3_merge(dim, batch), tag)
    return True


def apply_loads_type3(table: TableLog, feed: DataFrame, loads: Iterable[dt.date] | None = None,
                      stop_after: dt.date | None = None, loads_per_commit: int = 1
                      ) -> list[dt.date]:
    """Apply loads to a Type 3 table in order, committing each load (or group of loads)."""
    loads = sorted(loads) if loads is not None else feed_loads(feed)
    pending = _pending_loads(table.tags(), loads, stop_after)
    for group in _in_groups(pending, loads_per_commit):
        nxt = type3_merge(table.read(), _loads_batch(feed, group), order_by=("load_date", "seq"))
        table.replace(nxt, tags=tuple(load_tag(d) for d in group))
    return pending


def csv_drop_into_type3(table: TableLog, quarantine: TableLog, lines: DataFrame,
                        load_date: dt.date) -> bool:
    """Like ``csv_drop_into_type2``, for a Type 3 table."""
    tag = f"csv:{load_date.isoformat()}"
    if tag in table.tags():
        return False
    records = csv_records(quarantine, lines.where(F.col("load_date") == F.lit(load_date)), tag)
    table.replace(type3_merge(table.read(), records, order_by=CSV_ORDER), tag)
    return True


def apply_change_set_type3(table: TableLog, changes: DataFrame, tag: str) -> DataFrame:
    """Replace a Type 3 table with the result of a change set; re-read it."""
    if tag not in table.tags():
        table.replace(apply_type3_changes(table.read(), changes), tag)
    return table.read()


# ---------------------------------------------------------------- Type 4


def apply_change_set_type4(current: TableLog, history: TableLog, changes: DataFrame, tag: str
                           ) -> DataFrame:
    """Apply a change set to both Type 4 tables in one step; re-read them, tagged by target."""
    if tag not in current.tags():
        rows, archived = apply_type4_changes(current.read(), changes)
        old, new = stage_together([(history, archived), (current, rows)])
        commit_together((history, APPEND, old), (current, REPLACE, new), (tag,))
    return tagged_type4(current, history)


def publish_load_type4(current: TableLog, history: TableLog, feed: DataFrame,
                       load_date: dt.date, effective_date: dt.date | None = None) -> bool:
    """Archive old values to history, then replace the current table, for one load.

    Both outputs come from the same committed snapshot of the current table and count from
    the same moment, so a rerun after a stop at any point writes no history row twice.
    """
    tag = load_tag(load_date)
    if tag in current.tags():
        return False
    snapshot = current.read()
    batch = feed_batch(feed, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",), load_date=load_date)
    parts = type4_parts(snapshot, batch, effective_date or load_date)
    commit_type4(current, history, parts, (tag,))
    return True


def apply_loads_type4(current: TableLog, history: TableLog, feed: DataFrame,
                      loads: Iterable[dt.date] | None = None, stop_after: dt.date | None = None,
                      loads_per_commit: int = 1) -> list[dt.date]:
    """Apply loads to the Type 4 tables in order: per load (or group of loads) append the
    archived rows to history, then replace the current table, both from one snapshot."""
    loads = sorted(loads) if loads is not None else feed_loads(feed)
    pending = _pending_loads(current.tags(), loads, stop_after)
    if loads_per_commit == 1 and pending:
        _commit_each_load(history, current, _loads_batch(feed, pending), pending, "Modify_on")
        return pending
    for group in _in_groups(pending, loads_per_commit):
        tags = tuple(load_tag(d) for d in group)
        parts = type4_parts(current.read(), _loads_batch(feed, group),
                            order_by=("load_date", "seq"), effective_col="load_date")
        commit_type4(current, history, parts, tags)
    return pending


def append_load_history(current: TableLog, history: TableLog, feed: DataFrame,
                        load_date: dt.date, effective_date: dt.date | None = None) -> DataFrame:
    """Append one load's archived rows to history (never rewriting it); return the history."""
    tag = load_tag(load_date)
    if tag not in history.tags():
        batch = feed_batch(feed, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",), load_date=load_date)
        parts = type4_parts(current.read(), batch, effective_date or load_date)
        history.append(parts.history(), tag)
    return history.read()


def tagged_type4(current: TableLog, history: TableLog) -> DataFrame:
    """Both Type 4 tables as committed, tagged by target."""
    return (current.read().select(F.lit("current").alias("target"), "*",
                                  F.lit(None).cast("date").alias("Modify_on"))
            .unionByName(history.read().select(F.lit("history").alias("target"), "*")))
