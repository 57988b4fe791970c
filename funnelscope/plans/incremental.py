"""Keep a stored journey table current by merging each ingest day's events.

The store keeps, per customer, the running maximum of every time and price
column and, for every first-known attribute, the pair (event number, value)
with the lowest event number seen so far. Merging is therefore associative,
commutative and idempotent: a late event with a lower event number replaces a
stored first value, a re-delivered event changes nothing, and merging a batch
twice or in another grouping of days gives the same table.

Customers are spread over buckets. A merge reads the buckets of its customers and
writes those in which something changed; all others keep their files. It also
passes on the journeys that are new or changed, for other systems to follow. One
merge can cover many days: journeys are compared day by day all the same.

Layout under the store folder::

    state/<n>-<id>/bucket=<b>/  state of the customers of bucket b after merge n (Parquet)
    changes/commit=<n>-<id>/    journeys that merge n made or changed
    progress/<n>-<id>/          one row: version n, the last ingest day it covers and each bucket's folder

A merge writes its progress row last, so a stop before that leaves the previous
version current and the merge is simply redone on restart (into new folders;
nothing is overwritten or deleted).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.operators.journey import JOURNEY_COLUMNS, MAX_TIME_COLUMNS
from funnelscope.session import materialize, path_exists, spread
from funnelscope.sources.events import ATTRIBUTE_COLUMNS, PRICE_COLUMNS

MAX_COLUMNS = MAX_TIME_COLUMNS + PRICE_COLUMNS
FIRST_COLUMNS = ("signup_date",) + ATTRIBUTE_COLUMNS
STATE_COLUMNS = MAX_COLUMNS + tuple(f"first_{c}" for c in FIRST_COLUMNS)
#: Parts of a new store. More of them leave more files untouched, but make each smaller.
BUCKETS = 64


def _combined(c: str) -> F.Column:
    return F.min(c) if c.startswith("first_") else F.max(c)


def batch_state(events: DataFrame, *by: str) -> DataFrame:
    """Per-customer state of one batch of typed events, or of each part of it by further columns."""
    firsts = {
        f"first_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col("event_seq").alias("seq"), F.col(c).alias("value")))
        for c in FIRST_COLUMNS
    }
    return (
        events.where(F.col("customer_id").isNotNull())
        .select("customer_id", *by, *MAX_COLUMNS, *[e.alias(n) for n, e in firsts.items()])
        .groupBy("customer_id", *by)
        .agg(*(_combined(c).alias(c) for c in STATE_COLUMNS))
    )


def journeys_from_state(state: DataFrame, *keep: str) -> DataFrame:
    cols = {c: F.col(c) for c in MAX_COLUMNS}
    cols.update({c: F.col(f"first_{c}.value") for c in FIRST_COLUMNS})
    cols["customer_id"] = F.col("customer_id")
    return state.select(*keep, *[cols[c].alias(c) for c in JOURNEY_COLUMNS])


def _after_each_day(stored: DataFrame | None, daily: DataFrame) -> DataFrame:
    """State after each day with events, flagged where it or the journey differs from the one before.

    Rows without a day are the stored ones. A customer has one row a day, however many events.
    """
    rows = daily if stored is None else stored.withColumn("day", F.lit(None).cast("date")).unionByName(daily)
    order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("day"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.repartition(daily.rdd.getNumPartitions(), "customer_id").select("customer_id", "day", *(_combined(c).over(so_far).alias(c) for c in STATE_COLUMNS))
    state = F.struct(*STATE_COLUMNS)
    journey = F.struct(*MAX_COLUMNS, *(F.col(f"first_{c}.value").alias(c) for c in FIRST_COLUMNS))
    arrived = F.col("day").isNotNull()
    return rows.withColumns(
        {
            "is_new": arrived & (F.row_number().over(order) == 1),
            "state_changed": arrived & ~state.eqNullSafe(F.lag(state).over(order)),
            "journey_changed": arrived & ~journey.eqNullSafe(F.lag(journey).over(order)),
            "is_last": F.lead("customer_id").over(order).isNull(),
        }
    )


class JourneyStore:
    """A folder holding journey state in buckets, the changes of each merge and a progress log."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        latest = self._latest()
        self.buckets = buckets if latest is None else latest["buckets"]

    def _progress(self) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.root}/progress"):
            return None
        return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/progress")

    def _latest(self):
        progress = self._progress()
        return None if progress is None else progress.orderBy(F.desc("version")).first()

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    def current(self) -> tuple[int, dt.date | None]:
        """The latest committed version and the last ingest day it covers."""
        latest = self._latest()
        return (0, None) if latest is None else (int(latest["version"]), latest["last_day"])

    def arrived_until(self) -> tuple[dt.datetime | None, int]:
        """The latest arrival time among the merged events, and how many rows have it."""
        latest = self._latest()
        return (None, 0) if latest is None else (latest["last_time"], latest["last_rows"])

    def parts(self) -> dict[int, str]:
        """The folder of each bucket that holds customers."""
        latest = self._latest()
        return {} if latest is None else dict(latest["parts"])

    def state(self, buckets=None) -> DataFrame | None:
        """Stored state, of some buckets or all; None where there is none."""
        paths = [path for b, path in sorted(self.parts().items()) if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, events: DataFrame, last_day: dt.date) -> int:
        """Merge typed events that arrived up to ``last_day``; returns the new version."""
        version, done_until = self.current()
        parts, (last_time, last_rows) = self.parts(), self.arrived_until()
        name = f"{version + 1:012d}-{uuid.uuid4().hex[:12]}"
        day = F.to_date("ingested_at")
        # By day as well: one customer may hold a large part of all events.
        daily = materialize(batch_state(spread(events.withColumn("day", day), "customer_id", "day"), "day"))
        touched = {r[0] for r in daily.select(self.bucket()).distinct().collect()}  # at most one number per bucket
        merged = materialize(_after_each_day(self.state(touched), daily).withColumn("bucket", self.bucket()))

        changes = journeys_from_state(merged.where("journey_changed"), "day", "is_new")
        changes.write.mode("errorifexists").parquet(f"{self.root}/changes/commit={name}")
        changed = [r[0] for r in merged.where("state_changed").select("bucket").distinct().collect()]
        if changed:
            rewritten = merged.where(F.col("is_last") & F.col("bucket").isin(changed)).select("bucket", "customer_id", *STATE_COLUMNS)
            rewritten.repartition(len(changed), "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/state/{name}")
            parts.update({b: f"{self.root}/state/{name}/bucket={b}" for b in changed})

        newest = events.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n")).agg(F.max(F.struct("ingested_at", "n")).alias("m")).select("m.*").first()
        if newest["ingested_at"] is not None and (last_time is None or newest["ingested_at"] >= last_time):
            last_time, last_rows = newest
        covered = last_day if done_until is None else max(done_until, last_day)
        record = self.spark.createDataFrame(
            [(version + 1, covered, last_time, last_rows, self.buckets, parts, name)],
            "version bigint, last_day date, last_time timestamp_ntz, last_rows bigint, buckets int, parts map<int,string>, name string",
        )
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/progress/{name}")
        return version + 1

    def journeys(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise ValueError(f"journey store {self.root} holds no merged batch yet")
        return journeys_from_state(state)

    def changes(self) -> DataFrame:
        """Journeys that were new or changed on each ingest day, as they stood after it.

        A day that was merged in several steps shows once, with its last journey.
        """
        progress = self._progress()
        if progress is None:
            raise ValueError(f"journey store {self.root} holds no merged batch yet")
        done = F.broadcast(progress.select(F.col("name").alias("commit")))
        values = [c for c in JOURNEY_COLUMNS if c != "customer_id"]
        stored = self.spark.read.parquet(f"{self.root}/changes").join(done, "commit")
        latest = spread(stored, "day", "customer_id").groupBy("day", "customer_id").agg(F.bool_or("is_new").alias("is_new"), F.max_by(F.struct(*values), "commit").alias("j"))
        kind = F.when(F.col("is_new"), F.lit("new")).otherwise(F.lit("changed"))
        return latest.select(F.col("day").alias("ingest_date"), "customer_id", kind.alias("change"), *(F.col(f"j.{c}").alias(c) for c in values))


def ingest_day() -> F.Column:
    return F.to_date(F.col("ingested_at"))


def pending_days(events: DataFrame, after: dt.date | None, until: dt.date | None = None) -> list[dt.date]:
    """Distinct ingest days still to merge (one small row per calendar day)."""
    days = events.select(ingest_day().alias("day")).distinct()
    if after is not None:
        days = days.where(F.col("day") >= F.lit(after))
    if until is not None:
        days = days.where(F.col("day") <= F.lit(until))
    return [r["day"] for r in days.orderBy("day").collect()]


def merge_day_range(store: JourneyStore, events: DataFrame, first: dt.date, last: dt.date) -> int:
    """Merge the events ingested from ``first`` to ``last`` (inclusive) in one commit."""
    return store.merge(events.where(ingest_day().between(F.lit(first), F.lit(last))), last)


def run_incremental(
    store: JourneyStore,
    events: DataFrame,
    until: dt.date | None = None,
    days_per_merge: int | None = 1,
) -> int:
    """Merge every ingest day from the store's last one on, in ascending order.

    The last day is merged again where events have arrived since: it may have
    been under way, and merging an event twice changes nothing.

    ``days_per_merge`` days are stored per commit (``None``: all pending days in
    one commit); the changes of each day are the same. Returns the number of commits.
    """
    _, last = store.current()
    since, rows = store.arrived_until()
    if since is not None:
        at = F.lit(since).cast("timestamp_ntz")
        new = events.where(F.col("ingested_at") >= at).agg(F.count_if(F.col("ingested_at") > at), F.count(F.lit(1))).first()
        if new[0] == 0 and new[1] == rows:
            return 0
    days = pending_days(events, last, until)
    if not days:
        return 0
    step = len(days) if days_per_merge is None else max(1, days_per_merge)
    commits = 0
    for i in range(0, len(days), step):
        chunk = days[i : i + step]
        merge_day_range(store, events, chunk[0], chunk[-1])
        commits += 1
    return commits
