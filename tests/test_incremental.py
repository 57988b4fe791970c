"""Incremental journey merge: batch boundaries, restarts and repeats do not change the table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from funnelscope.operators import journey
from funnelscope.operators.journey_sql import JOURNEY_CHANGE_FEED_SQL
from funnelscope.plans import incremental
from funnelscope.sources.events import read_funnel_events, typed_events
from tests.frames import differences, run_duck, spark_rows


def test_day_batches_then_resume(spark, small_dir):
    events = typed_events(read_funnel_events(spark, small_dir, with_ingest_time=True)).cache()
    expected = spark_rows(journey.customer_journey(events))
    store = incremental.JourneyStore(spark, tempfile.mkdtemp(prefix="journey-store-"))
    days = incremental.pending_days(events, None)
    # Stop after eight single-day batches, then resume and catch up in batches of 300 days.
    assert incremental.run_incremental(store, events, until=days[7], days_per_merge=1) == 8
    assert store.current() == (8, days[7])
    # Merging an already merged day again changes nothing, and keeps the progress.
    incremental.merge_day_range(store, events, days[3], days[3])
    assert store.current() == (9, days[7])
    resumed = incremental.JourneyStore(spark, store.root)
    incremental.run_incremental(resumed, events, days_per_merge=300)
    assert resumed.current()[1] == days[-1]
    assert differences(spark_rows(resumed.journeys()), expected) == []
    assert incremental.run_incremental(resumed, events) == 0
    # Single days, a repeated one and long batches leave the same changes as the whole table at once.
    assert differences(spark_rows(resumed.changes()), run_duck(small_dir, JOURNEY_CHANGE_FEED_SQL)) == []
    events.unpersist()


def test_untouched_buckets_keep_their_files(spark, small_dir):
    events = typed_events(read_funnel_events(spark, small_dir, with_ingest_time=True)).cache()
    days = incremental.pending_days(events, None)
    store = incremental.JourneyStore(spark, tempfile.mkdtemp(prefix="journey-store-"))
    incremental.run_incremental(store, events, until=days[-2], days_per_merge=None)
    before = store.parts()
    incremental.merge_day_range(store, events, days[10], days[10])
    assert store.parts() == before
    incremental.merge_day_range(store, events, days[-1], days[-1])
    customers = events.where(f"to_date(ingested_at) = '{days[-1]}' AND customer_id IS NOT NULL")
    touched = {r[0] for r in customers.select(store.bucket()).distinct().collect()}
    assert {b for b, path in store.parts().items() if before.get(b) != path} <= touched
    assert len(touched) < len(before)
    assert differences(spark_rows(store.journeys()), spark_rows(journey.customer_journey(events))) == []
    events.unpersist()


def test_event_with_the_latest_time_arrives_later(spark, small_dir):
    events = typed_events(read_funnel_events(spark, small_dir, with_ingest_time=True)).where("customer_id IS NOT NULL").limit(2).cache()
    events = events.withColumn("ingested_at", F.lit("2024-01-01 10:00:00").cast("timestamp_ntz"))
    store = incremental.JourneyStore(spark, tempfile.mkdtemp(prefix="journey-store-"))
    first = events.where(F.col("event_seq") == events.agg(F.min("event_seq")).first()[0])
    assert [incremental.run_incremental(store, e) for e in (first, first, events, events)] == [1, 0, 1, 0]
    assert differences(spark_rows(store.journeys()), spark_rows(journey.customer_journey(events))) == []


def test_resume_within_a_day(spark, small_dir):
    """A merge that stopped at noon takes the rest of that day when it goes on."""
    events = typed_events(read_funnel_events(spark, small_dir, with_ingest_time=True)).cache()
    noon = incremental.pending_days(events, None)[200]
    store = incremental.JourneyStore(spark, tempfile.mkdtemp(prefix="journey-store-"))
    incremental.run_incremental(store, events.where(f"ingested_at < timestamp_ntz'{noon} 12:00:00'"), days_per_merge=None)
    incremental.run_incremental(store, events, days_per_merge=None)
    assert differences(spark_rows(store.journeys()), spark_rows(journey.customer_journey(events))) == []
    events.unpersist()


def test_late_event_replaces_first_value(spark):
    rows = [(10, 1, "2024-01-02 00:00:00", "late-rep"), (5, 1, "2024-01-03 00:00:00", "early-rep")]
    events = spark.createDataFrame(rows, "event_seq bigint, customer_id bigint, ingested_at string, sales_rep string")
    for c in journey.MAX_TIME_COLUMNS + ("signup_date",):
        events = events.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ("acquisition", "country"):
        events = events.withColumn(c, F.lit(None).cast("string"))
    for c in ("list_price", "discount", "final_price"):
        events = events.withColumn(c, F.lit(None).cast("double"))
    events = events.withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    store = incremental.JourneyStore(spark, tempfile.mkdtemp(prefix="journey-store-"))
    incremental.run_incremental(store, events, days_per_merge=1)
    assert store.journeys().first().sales_rep == "early-rep"
