"""Alerts for carts left alone, each raised once as it falls due.

Every batch of arriving events is stored and then settles the carts that have
fallen due by its latest arrival. What follows a cart within 24 hours lies on its own
day, from the cart's time of day on, or on the next, up to that time of day. Two
running minima per customer and day therefore tell when the first answer to a cart
arrived, however many events a customer has.

Layout under the work folder::

    events/batch_id=<n>/attempt=<id>/  events with a cart, a checkout or a purchase
    output/commit=<id>/                alerts of one step
    progress/<id>/                     one row: the step's batch, its alerts and the time up to which carts are settled

A step writes its progress row last, and only alerts with such a row count. A batch
that is replayed after a stop is passed over if it has one, and is settled anew if not.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.session import path_exists
from funnelscope.sources.events import typed_events
from funnelscope.streaming.sinks import batch_writer, run_until_caught_up
from funnelscope.streaming.source import event_stream

PATIENCE = dt.timedelta(days=1)
_TIMES = ("add_to_cart_at", "checkout_at", "purchase_at")
_EVENT = "event_seq bigint, customer_id bigint, add_to_cart_at timestamp_ntz, checkout_at timestamp_ntz, purchase_at timestamp_ntz, ingested_at timestamp_ntz"
_ALERT = "event_seq bigint, customer_id bigint, add_to_cart_at timestamp_ntz, due_at timestamp_ntz"
_PROGRESS = "step bigint, batch_id bigint, commit string, latest timestamp_ntz, settled timestamp_ntz"


def _time(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _due(cart: str, arrival: str) -> Column:
    return F.greatest(F.col(cart) + F.lit(PATIENCE), F.col(arrival))


def _relevant(raw: DataFrame) -> DataFrame:
    """Events of known customers with a cart, a checkout or a purchase."""
    events = typed_events(raw).select("event_seq", "customer_id", *_TIMES, "ingested_at")
    return events.where(F.col("customer_id").isNotNull() & F.coalesce(*_TIMES).isNotNull())


def carts_with_answers(events: DataFrame) -> DataFrame:
    """Each cart once, with its due time and when the first checkout or purchase within 24 hours of it arrived.

    ``first_batch`` is the batch that brought the cart; ``events`` may hold copies.
    """
    row = lambda c, kind, back=0: F.when(
        F.col(c).isNotNull(), F.struct(F.date_sub(F.to_date(c), back).alias("day"), F.col(c).alias("at"), F.lit(kind).alias("kind"))
    )
    rows = [row("add_to_cart_at", "cart"), *(row(c, kind, back) for c in _TIMES[1:] for back, kind in enumerate(("same day", "next day")))]
    moments = events.select("event_seq", "customer_id", "ingested_at", "batch_id", F.explode(F.array_compact(F.array(*rows))).alias("r"))
    moments = moments.select("event_seq", "customer_id", "ingested_at", "batch_id", "r.*")
    # A cart stands a day later among the answers of the next day.
    moments = moments.withColumn("until", F.when(F.col("kind") == "cart", F.col("at") + F.lit(PATIENCE)).otherwise(F.col("at")))
    day = Window.partitionBy("customer_id", "day")
    arrival = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("ingested_at")))
    answered = moments.withColumn("later", arrival("same day").over(day.orderBy(F.desc("at")))).withColumn("next", arrival("next day").over(day.orderBy("until")))
    carts = answered.where("kind = 'cart'").groupBy("customer_id", "day", "event_seq").agg(
        F.min("at").alias("add_to_cart_at"),
        F.min("ingested_at").alias("ingested_at"),
        F.min(F.least("later", "next")).alias("answered_at"),
        F.min("batch_id").alias("first_batch"),
    )
    return carts.withColumn("due_at", _due("add_to_cart_at", "ingested_at"))


class CartAlerts:
    """A folder with the events, alerts and progress of one stream of alerts."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.root = work.rstrip("/")

    def _progress(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/progress"):
            return self.spark.createDataFrame([], _PROGRESS)
        return self.spark.read.schema(_PROGRESS).option("recursiveFileLookup", True).parquet(f"{self.root}/progress")

    def _last(self):
        return self._progress().orderBy(F.desc("step")).first()

    def _events(self) -> DataFrame:
        return self.spark.read.schema(f"{_EVENT}, batch_id bigint, attempt string").parquet(f"{self.root}/events")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of raw events and raise the alerts that fell due before its latest arrival."""
        last = self._last()
        if last and last["batch_id"] >= batch_id:
            return
        batch_writer(f"{self.root}/events", _relevant)(batch, batch_id)
        latest = batch.agg(F.max("ingested_at")).first()[0]  # any event moves the clock
        earliest = self._events().where(F.col("batch_id") == batch_id).agg(F.min("add_to_cart_at")).first()[0]
        if last and last["latest"]:
            latest = max(latest or last["latest"], last["latest"])
            # Carts of earlier batches that are still open are a day old at most when the clock stood still.
            earliest = min(earliest or last["latest"], last["latest"] - PATIENCE, *self._earliest_of_arrival(last["latest"]))
        self._settle(last, batch_id, latest, latest, earliest)

    def close(self) -> None:
        """Raise the alerts that fall due with the latest arrival itself, once no more events are waiting."""
        last = self._last()
        if last and last["latest"] and last["settled"] <= last["latest"]:
            at = last["latest"]
            due = self._events().where((F.col("ingested_at") == _time(at)) | (F.col("add_to_cart_at") == _time(at - PATIENCE)))
            earliest = due.where(_due("add_to_cart_at", "ingested_at") == _time(at)).agg(F.min("add_to_cart_at")).first()[0]
            self._settle(last, last["batch_id"], at, at + dt.timedelta(microseconds=1), earliest)

    def _earliest_of_arrival(self, at: dt.datetime) -> list[dt.datetime]:
        found = self._events().where(F.col("ingested_at") == _time(at)).agg(F.min("add_to_cart_at")).first()[0]
        return [found] if found else []

    def _settle(self, last, batch_id: int, latest: dt.datetime | None, until: dt.datetime | None, earliest: dt.datetime | None) -> None:
        """Raise the alerts of carts due before ``until`` and not settled yet; none of them is older than ``earliest``."""
        commit = uuid.uuid4().hex
        since = last["settled"] if last else None
        until = max(filter(None, (since, until)), default=None)
        if earliest is not None:
            known = self._events()
            if since:
                known = known.where(" OR ".join(f"{c} >= TIMESTAMP_NTZ '{earliest}'" for c in _TIMES))
            carts = carts_with_answers(known).where(F.col("due_at") < _time(until))
            if since:
                open_ = F.col("due_at") >= _time(since)
                carts = carts.where(open_ | (F.col("first_batch") > last["batch_id"]))
            alone = carts.where("answered_at IS NULL OR answered_at > due_at")
            alone.select("event_seq", "customer_id", "add_to_cart_at", "due_at").write.parquet(f"{self.root}/output/commit={commit}")
        row = (last["step"] + 1 if last else 0, batch_id, commit, latest, until)
        self.spark.createDataFrame([row], _PROGRESS).coalesce(1).write.parquet(f"{self.root}/progress/{commit}")

    def alerts(self) -> DataFrame:
        """Every alert raised so far."""
        if not path_exists(self.spark, f"{self.root}/output"):
            return self.spark.createDataFrame([], _ALERT)
        stored = self.spark.read.schema(f"{_ALERT}, commit string").parquet(f"{self.root}/output")
        return stored.join(F.broadcast(self._progress().select("commit")), "commit", "left_semi").drop("commit")


def cart_alert_stream(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    """Run the alerts over all events that have arrived; returns every alert raised so far.

    An alert is raised with the first batch after it is due: a cart without a checkout
    or purchase within 24 hours, by what had arrived when it fell due. Files have to
    come in order of arrival.
    """
    store = CartAlerts(spark, work)
    run_until_caught_up(event_stream(spark, source_dir, **source).writeStream.foreachBatch(store.add), f"{store.root}/checkpoint")
    store.close()
    return store.alerts()
