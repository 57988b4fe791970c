"""Funnel events as a Structured Streaming source, and the event clocks used for watermarks.

Watermarks need a zoned timestamp, while event times here are naive. The
clock of a naive time is the instant with the same number of microseconds
since 1970-01-01 00:00, which orders exactly as the naive times do whatever
the session time zone, and whose hour and day windows fall on the naive
hours and calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.functions.expressions import NTZ_EPOCH, col_of, instant_to_naive, micros_between

# Stored layout of raw funnel events.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_view_at", T.StringType()),
        T.StructField("add_to_cart_at", T.StringType()),
        T.StructField("checkout_at", T.StringType()),
        T.StructField("purchase_at", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("expected_delivery_date", T.StringType()),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("acquisition", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("final_price", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

def event_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "funnel_events.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the event table in ``source_dir``: the files that match ``file_glob``, or those in folders that do."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_pattern(source_dir, file_glob))


def file_pattern(source_dir: str, file_glob: str = "funnel_events.parquet") -> str:
    # The braces make a pattern of the name: as a plain path, a single file would have to be a folder.
    return f"{source_dir.rstrip('/')}/{{{file_glob}}}"


def clock(naive_time: str | Column) -> Column:
    """Zoned instant with the same microseconds since the epoch as the naive time."""
    epoch = F.lit(NTZ_EPOCH).cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, col_of(naive_time)))


def naive(instant: str | Column) -> Column:
    """Inverse of ``clock``."""
    return instant_to_naive(col_of(instant))


def dedup_by_event(stream: DataFrame) -> DataFrame:
    """Pass each event number once, at its first arrival, however late it comes.

    The event numbers seen stay in the stream's state. A watermark would bound
    it, but would also drop first arrivals whenever files come out of order.
    """
    return stream.dropDuplicates(["event_seq"])
