"""Streaming jobs over arriving funnel events.

Every job reads the event files as a stream, keeps its state in the
checkpoint folder it is given, and writes to an output folder. Running a job
again with the same checkpoint and output folders continues where it
stopped; the final result does not depend on how the input was split into
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelscope.functions.expressions import MICROS_PER_HOUR, micros_between
from funnelscope.operators.journey import JOURNEY_COLUMNS, deal_status_column
from funnelscope.plans.incremental import batch_state, journeys_from_state
from funnelscope.session import parts_of_files
from funnelscope.sources.events import typed_events
from funnelscope.streaming.sinks import batch_writer, latest_rows, read_batches, run_until_caught_up
from funnelscope.streaming.source import clock, dedup_by_event, event_stream, file_pattern, naive

# Stage columns and the stage names used by the streaming counts.
STREAM_STAGES = (
    ("view", "product_view_at"),
    ("cart", "add_to_cart_at"),
    ("checkout", "checkout_at"),
    ("purchase", "purchase_at"),
)


def _folders(work: str) -> tuple[str, str]:
    return f"{work.rstrip('/')}/output", f"{work.rstrip('/')}/checkpoint"


# Re-delivered events ------------------------------------------------------------


def stream_dedup_events(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    """Each event number passed on once; the output is an exactly-once Parquet file sink."""
    out, checkpoint = _folders(work)
    passed = dedup_by_event(event_stream(spark, source_dir, **source)).select(
        "event_seq", "customer_id", "event_type", "ingested_at"
    )
    run_until_caught_up(passed.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out).select("event_seq", "customer_id", "event_type", "ingested_at")


# Per-customer journey state --------------------------------------------------------


def journey_updates(stream: DataFrame) -> DataFrame:
    """Streaming per-customer journey state (update mode); a copy of an event changes nothing in it.

    Events are dealt out before they are summed up, so that no task sorts a whole file. By
    day as well: one customer may hold a large part of all events.
    """
    return batch_state(typed_events(stream).repartition("customer_id", F.to_date("ingested_at")))


def _run_journeys(spark: SparkSession, source_dir: str, writer: DataStreamWriter, checkpoint: str, file_glob: str | None = None, **_) -> None:
    pattern = file_pattern(source_dir, file_glob) if file_glob else file_pattern(source_dir)
    run_until_caught_up(writer, checkpoint, parts_of_files(spark, pattern))


def stream_journey_state(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    """One journey row per customer kept current as events arrive; returns the final table."""
    out, checkpoint = _folders(work)
    updates = journey_updates(event_stream(spark, source_dir, **source))
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(out, journeys_from_state))
    _run_journeys(spark, source_dir, writer, checkpoint, **source)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in journeys_from_state(updates).schema.fields)
    return latest_rows(read_batches(spark, out, schema), ["customer_id"]).select(*JOURNEY_COLUMNS)


def stream_status_counts(spark: SparkSession, source_dir: str, work: str, as_of, **source) -> DataFrame:
    """Journeys per deal status as of ``as_of``, from the streaming journey state."""
    out, checkpoint = _folders(work)
    updates = journey_updates(event_stream(spark, source_dir, **source))

    def status_rows(batch: DataFrame) -> DataFrame:
        return journeys_from_state(batch).select("customer_id", deal_status_column(as_of).alias("deal_status"))

    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(out, status_rows))
    _run_journeys(spark, source_dir, writer, checkpoint, **source)
    latest = latest_rows(read_batches(spark, out, "customer_id bigint, deal_status string"), ["customer_id"])
    return latest.groupBy("deal_status").agg(F.count(F.lit(1)).alias("journeys"))


# Running funnel per ingest day -----------------------------------------------------


def first_stage_days(stream: DataFrame) -> DataFrame:
    """Streaming first ingest day per (stage, customer), plus one marker row per ingest day."""
    typed = typed_events(stream)
    day = F.to_date("ingested_at")
    known = F.col("customer_id").isNotNull()
    items = [
        F.when(known & F.col(c).isNotNull(), F.struct(F.lit(stage).alias("kind"), F.col("customer_id"), F.lit(None).cast("date").alias("day")))
        for stage, c in STREAM_STAGES
    ]
    items.append(F.struct(F.lit("*").alias("kind"), F.lit(None).cast("bigint").alias("customer_id"), day.alias("day")))
    rows = typed.select(day.alias("ingest_day"), F.explode(F.array(*items)).alias("r")).where(F.col("r").isNotNull())
    return rows.groupBy("r.kind", "r.customer_id", "r.day").agg(F.min("ingest_day").alias("first_day"))


def running_funnel(first_days: DataFrame) -> DataFrame:
    """Cumulative distinct customers per stage up to each ingest day that has an event."""
    days = first_days.where(F.col("kind") == "*").select(F.col("day").alias("ingest_date"))
    stage_counts = (
        first_days.where(F.col("kind") != "*")
        .groupBy(F.col("first_day").alias("ingest_date"))
        .agg(*[F.count_if(F.col("kind") == s).alias(s) for s, _ in STREAM_STAGES])
    )
    both = days.join(stage_counts, "ingest_date", "full").fillna(0, [s for s, _ in STREAM_STAGES])
    running = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)
    names = {"view": "viewers", "cart": "carters", "checkout": "checkouters", "purchase": "purchasers"}
    out = both.select(
        "ingest_date",
        *[F.sum(s).over(running).cast("bigint").alias(names[s]) for s, _ in STREAM_STAGES],
    )
    return out.join(days, "ingest_date", "left_semi")


def stream_running_funnel(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    out, checkpoint = _folders(work)
    firsts = first_stage_days(event_stream(spark, source_dir, **source))
    run_until_caught_up(firsts.writeStream.outputMode("update").foreachBatch(batch_writer(out)), checkpoint)
    stored = read_batches(spark, out, "kind string, customer_id bigint, day date, first_day date")
    return running_funnel(latest_rows(stored, ["kind", "customer_id", "day"]))


# Hourly stage counts by event time ----------------------------------------------------


def hourly_stage_updates(stream: DataFrame) -> DataFrame:
    """Streaming per-(hour, stage, customer) event counts by event time.

    One row per stage an event sets; copies are dropped by (event number,
    stage, time). No row is too late to count.
    """
    typed = typed_events(stream)
    items = [F.struct(F.lit(stage).alias("stage"), F.col(c).alias("at")) for stage, c in STREAM_STAGES]
    rows = (
        typed.select("event_seq", "customer_id", F.explode(F.array(*items)).alias("r"))
        .select("event_seq", "customer_id", "r.stage", "r.at")
        .where(F.col("at").isNotNull())
        .withColumn("_t", clock("at"))
        .dropDuplicates(["event_seq", "stage", "_t"])
    )
    return rows.groupBy(F.window("_t", "1 hour").alias("w"), "stage", "customer_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def stream_hourly_stage_counts(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    out, checkpoint = _folders(work)
    updates = hourly_stage_updates(event_stream(spark, source_dir, **source))

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(naive("w.start").alias("window_start"), "stage", "customer_id", "events")

    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(batch_writer(out, rows)), checkpoint)
    stored = read_batches(spark, out, "window_start timestamp_ntz, stage string, customer_id bigint, events bigint")
    latest = latest_rows(stored, ["window_start", "stage", "customer_id"])
    return latest.groupBy("window_start", "stage").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("customer_id").alias("customers")
    )


# Late arrivals per ingest day ---------------------------------------------------------


def late_arrival_updates(stream: DataFrame) -> DataFrame:
    """Streaming per-ingest-day counts of events and of those over a day late."""
    typed = dedup_by_event(typed_events(stream)).withColumn("_arrival", clock("ingested_at"))
    event_time = F.greatest(*[F.col(c) for _, c in STREAM_STAGES])
    delay = micros_between(event_time, F.col("ingested_at"))
    rows = typed.select("_arrival", delay.alias("delay_us")).where(F.col("delay_us").isNotNull())
    return rows.groupBy(F.window("_arrival", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_us") > F.lit(24 * MICROS_PER_HOUR)).cast("bigint").alias("late_events"),
        F.max("delay_us").alias("max_delay_us"),
    )


def stream_late_arrivals(spark: SparkSession, source_dir: str, work: str, **source) -> DataFrame:
    out, checkpoint = _folders(work)
    updates = late_arrival_updates(event_stream(spark, source_dir, **source))

    def rows(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.to_date(naive("w.start")).alias("ingest_date"),
            "events",
            "late_events",
            (F.col("max_delay_us") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )

    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(batch_writer(out, rows)), checkpoint)
    stored = read_batches(spark, out, "ingest_date date, events bigint, late_events bigint, max_delay_hours double")
    return latest_rows(stored, ["ingest_date"])
