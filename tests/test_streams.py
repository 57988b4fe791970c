"""Streaming jobs: micro-batch size and restarts do not change the final result."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from funnelscope.streaming import cart_alerts
from funnelscope.streaming import funnel_streams as fs
from funnelscope.streaming import streams_sql as sql
from funnelscope.streaming.source import RAW_EVENT_SCHEMA
from tests.frames import differences, run_duck, spark_rows

JOBS = {
    "dedup": (fs.stream_dedup_events, sql.STREAM_DEDUP_EVENTS_SQL, {}),
    "journeys": (fs.stream_journey_state, sql.STREAM_JOURNEY_STATE_SQL, {}),
    "status": (fs.stream_status_counts, sql.STREAM_STATUS_COUNTS_SQL, {"as_of": "2024-07-01 00:00:00"}),
    "running": (fs.stream_running_funnel, sql.STREAM_RUNNING_FUNNEL_SQL, {}),
    "hourly": (fs.stream_hourly_stage_counts, sql.STREAM_HOURLY_STAGE_COUNTS_SQL, {}),
    "late": (fs.stream_late_arrivals, sql.STREAM_LATE_ARRIVALS_SQL, {}),
}


@pytest.fixture(scope="module")
def split_source(small_dir):
    """The small event table as a folder of 5 part files that arrive out of order, one micro-batch each."""
    table = pq.read_table(os.path.join(small_dir, "funnel_events.parquet"))
    source = tempfile.mkdtemp(prefix="funnel-stream-")
    folder = os.path.join(source, "funnel_events.parquet")
    os.mkdir(folder)
    step = (table.num_rows + 4) // 5
    for when, i in enumerate([3, 0, 4, 2, 1]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + when, 1_700_000_000 + when))
    return source


@pytest.mark.parametrize("name", sorted(JOBS))
def test_micro_batches_match_whole_table(spark, small_dir, split_source, name):
    job, statement, extra = JOBS[name]
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    got = job(spark, split_source, work, max_files_per_trigger=1, **extra)
    assert differences(spark_rows(got), run_duck(small_dir, statement)) == []


@pytest.mark.parametrize("name", ["journeys", "hourly", "running"])
def test_restart_continues(spark, small_dir, split_source, name):
    job, statement, extra = JOBS[name]
    source = tempfile.mkdtemp(prefix="stream-restart-src-")
    work = tempfile.mkdtemp(prefix=f"stream-restart-{name}-")
    parts, table = os.path.join(split_source, "funnel_events.parquet"), os.path.join(source, "funnel_events.parquet")
    os.mkdir(table)
    files = sorted(os.listdir(parts), reverse=True)
    for f in files[:2]:
        shutil.copy(os.path.join(parts, f), table)
    job(spark, source, work, max_files_per_trigger=1, **extra)
    for f in files[2:]:
        shutil.copy(os.path.join(parts, f), table)
    got = job(spark, source, work, max_files_per_trigger=2, **extra)
    assert differences(spark_rows(got), run_duck(small_dir, statement)) == []


def test_cart_alerts_over_batches_and_a_restart(spark, odd_dir):
    """Files in order of arrival, a border between two copies of an event, and a stop in the middle."""
    events = pq.read_table(os.path.join(odd_dir, "funnel_events.parquet")).sort_by("ingested_at")
    seqs = events["event_seq"].to_pylist()
    border = next(i for i in range(len(seqs) // 2, len(seqs)) if seqs[i] == seqs[i - 1])
    source, work = tempfile.mkdtemp(prefix="stream-alerts-src-"), tempfile.mkdtemp(prefix="stream-alerts-")
    table = os.path.join(source, "funnel_events.parquet")
    os.mkdir(table)
    for when, (start, end) in enumerate([(0, 9000), (9000, border), (border, border + 5000), (border + 5000, len(seqs))]):
        path = os.path.join(table, f"part-{when}.parquet")
        pq.write_table(events.slice(start, end - start), path)
        os.utime(path, (1_700_000_000 + when, 1_700_000_000 + when))
        if when == 1:
            so_far = cart_alerts.cart_alert_stream(spark, source, work, max_files_per_trigger=1).count()
    got = spark_rows(cart_alerts.cart_alert_stream(spark, source, work, max_files_per_trigger=1))
    assert 0 < so_far < len(got)
    assert differences(got, run_duck(odd_dir, sql.CART_ALERT_STREAM_SQL)) == []


def _cart_events(spark, rows):
    """Raw events made up for the test: number, customer, cart time, checkout time and arrival."""
    empty = {f.name: None for f in RAW_EVENT_SCHEMA.fields}
    names = ("event_seq", "customer_id", "add_to_cart_at", "checkout_at", "ingested_at")
    return spark.createDataFrame([tuple({**empty, **dict(zip(names, r))}.values()) for r in rows], RAW_EVENT_SCHEMA)


def test_one_load_in_several_batches_settles_carts_once(spark):
    """Events of one load share their arrival: a cart due with it counts what later batches of the load bring."""
    load = dt.datetime(2024, 3, 5, 6)
    first = _cart_events(spark, [
        (1, 7, "2024-03-01 10:00:00", None, load),
        (2, 8, "2024-03-01 10:00:00", None, load),
        (3, 9, "2024-03-04 06:00:00", None, load),
        (4, 9, "2024-03-04 07:00:00", None, load),
    ])
    second = _cart_events(spark, [(5, 7, None, "2024-03-02 10:00:00", load), (6, 8, None, "2024-03-02 10:00:01", load), (2, 8, "2024-03-01 10:00:00", None, load)])
    store = cart_alerts.CartAlerts(spark, tempfile.mkdtemp(prefix="cart-alerts-"))
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:  # each is replayed once
        store.add(batch, batch_id)
    assert store.alerts().count() == 0
    store.close()
    store.close()
    assert sorted((r["event_seq"], r["due_at"]) for r in store.alerts().collect()) == [(2, load), (3, load)]
    # The next load: cart 4 fell due before it; a copy of a settled cart raises nothing.
    store.add(_cart_events(spark, [(7, 9, None, "2024-03-04 08:00:00", dt.datetime(2024, 3, 6)), (2, 8, "2024-03-01 10:00:00", None, load)]), 2)
    store.close()
    assert sorted(r["event_seq"] for r in store.alerts().collect()) == [2, 3, 4]
