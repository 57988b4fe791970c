"""Rows are grouped in more parts the more input there is, whatever the number set for shuffles."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from funnelscope import session
from funnelscope.operators import customer_paths
from funnelscope.plans import incremental
from funnelscope.session import PARTS_PER_INPUT_SPLIT
from funnelscope.sources.events import distinct_events, typed_events
from funnelscope.streaming import funnel_streams
from funnelscope.streaming.source import RAW_EVENT_SCHEMA

SPLITS = 5


def _raw(spark):
    """Events made up for the test, two copies of each, in several splits."""
    empty = {f.name: None for f in RAW_EVENT_SCHEMA.fields}
    stored = {"product_view_at": "2024-01-02 10:00:00", "ingested_at": dt.datetime(2024, 1, 3)}
    rows = [tuple({**empty, **stored, "event_seq": i % 20, "customer_id": i % 10}.values()) for i in range(40)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, SPLITS), RAW_EVENT_SCHEMA)


def test_distinct_events_are_spread_by_input(spark):
    found = distinct_events(_raw(spark))
    assert found.rdd.getNumPartitions() == SPLITS * PARTS_PER_INPUT_SPLIT
    assert found.count() == 20


def test_time_ordered_funnel_is_spread_by_input(spark, capsys):
    found = customer_paths.time_ordered_funnel(typed_events(_raw(spark)))
    found.explain()
    assert f", {SPLITS * PARTS_PER_INPUT_SPLIT}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted({r["customers"] for r in found.collect()}) == [0, 10]


def _merged(spark, monkeypatch):
    """A store after one merge, and the number of parts in which its days were summed up."""
    parts, store = [], incremental.materialize
    monkeypatch.setattr(incremental, "materialize", lambda df: parts.append(df.rdd.getNumPartitions()) or store(df))
    journeys = incremental.JourneyStore(spark, tempfile.mkdtemp(prefix="journeys-"))
    journeys.merge(typed_events(_raw(spark)), dt.date(2024, 1, 3))
    return journeys, parts[0]


def test_merged_days_are_spread_by_input(spark, monkeypatch):
    journeys, parts = _merged(spark, monkeypatch)
    assert parts == SPLITS * PARTS_PER_INPUT_SPLIT
    assert journeys.journeys().count() == 10


def test_changes_come_from_days_spread_by_input(spark, monkeypatch):
    journeys, parts = _merged(spark, monkeypatch)
    assert parts == SPLITS * PARTS_PER_INPUT_SPLIT
    assert [(r["change"], r["count"]) for r in journeys.changes().groupBy("change").count().collect()] == [("new", 10)]


def _streamed(spark, monkeypatch, stream, *more):
    """What a stream over a stored copy of the events returns, and in how many parts it keeps its state."""
    source, work = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="stream-")
    _raw(spark).coalesce(1).write.parquet(f"{source}/funnel_events.parquet")
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = sum(os.path.getsize(f"{folder}/{name}") for folder, _, names in os.walk(source) for name in names if name.endswith(".parquet"))
    monkeypatch.setattr(session, "BYTES_PER_PART", size // (before + 3))
    found = stream(spark, source, work, *more).collect()
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
    return found, len([name for name in os.listdir(f"{work}/checkpoint/state/0") if name.isdigit()]) - before


def test_streamed_journeys_are_spread_by_input(spark, monkeypatch):
    found, more_parts = _streamed(spark, monkeypatch, funnel_streams.stream_journey_state)
    assert len(found) == 10
    assert more_parts >= 3


def test_streamed_status_counts_are_spread_by_input(spark, monkeypatch):
    found, more_parts = _streamed(spark, monkeypatch, funnel_streams.stream_status_counts, dt.datetime(2024, 7, 1))
    assert sum(r["journeys"] for r in found) == 10
    assert more_parts >= 3


def test_parts_of_streamed_files_hold_few_megabytes(spark, tmp_path):
    for i in range(2):
        with open(tmp_path / f"{i}.parquet", "wb") as file:
            file.truncate(160 << 20)  # a made-up file of that length, without content
    assert session.parts_of_files(spark, f"{tmp_path}/*.parquet") == 80
