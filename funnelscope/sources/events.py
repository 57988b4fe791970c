"""Reading raw funnel events and turning them into typed events.

Raw events carry their seven time columns as free text. ``typed_events``
applies the strict time rule; ``distinct_events`` additionally keeps one row
per event number, dropping re-delivered copies (which are identical rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.expressions import parse_time_text
from funnelscope.session import spread

TIME_COLUMNS = (
    "product_view_at",
    "add_to_cart_at",
    "checkout_at",
    "purchase_at",
    "order_date",
    "expected_delivery_date",
    "signup_date",
)
ATTRIBUTE_COLUMNS = ("sales_rep", "acquisition", "country")
PRICE_COLUMNS = ("list_price", "discount", "final_price")

# Column order of a typed event row.
EVENT_COLUMNS = (
    "event_seq",
    "customer_id",
    "event_type",
    "product_view_at",
    "add_to_cart_at",
    "checkout_at",
    "purchase_at",
    "order_date",
    "expected_delivery_date",
    "sales_rep",
    "signup_date",
    "acquisition",
    "country",
    "list_price",
    "discount",
    "final_price",
)

# Columns an event table must have; ``ingested_at`` is required only by the
# incremental and streaming jobs.
REQUIRED_EVENT_COLUMNS = EVENT_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the job needs; the message names them."""


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_funnel_events(spark: SparkSession, data_dir: str, with_ingest_time: bool = False) -> DataFrame:
    """Raw funnel events, checked for the required columns."""
    raw = read_table(spark, data_dir, "funnel_events")
    required = REQUIRED_EVENT_COLUMNS + (("ingested_at",) if with_ingest_time else ())
    require_columns(raw, required, "funnel_events")
    return raw


def typed_events(raw: DataFrame, formats=()) -> DataFrame:
    """Parse the seven time texts; other columns keep their values unchanged.

    ``formats`` adds time layouts accepted besides the strict ISO rule.
    Copies of an event are kept: the journey collapse is idempotent under
    them, which saves a shuffle on the event number.
    """
    require_columns(raw, REQUIRED_EVENT_COLUMNS, "events")
    cols = []
    for c in EVENT_COLUMNS:
        if c in TIME_COLUMNS:
            cols.append(parse_time_text(c, formats).alias(c))
        elif c == "customer_id":
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c in PRICE_COLUMNS:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    if "ingested_at" in raw.columns:
        cols.append(F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))
    return raw.select(*cols)


def distinct_events(raw: DataFrame) -> DataFrame:
    """Typed events with one row per event number (re-delivered copies dropped)."""
    return spread(typed_events(raw), "event_seq").dropDuplicates(["event_seq"])
