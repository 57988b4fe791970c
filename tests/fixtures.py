"""Small raw event tables built by the tests themselves (all values are made up)."""

from __future__ import annotations

from funnelscope.streaming.source import RAW_EVENT_SCHEMA

RAW_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# Edge cases, one customer per scenario, rows in file order; as of 2024-03-10 00:00.
# (customer_id, event_type, view, cart, checkout, purchase, order_date, delivery, rep, signup,
#  channel, country, list_price, discount, final_price)
EDGE_ROWS = [
    (1, "view", "2024-03-01 00:00:00", None, None, None, None, None, None, "2024-02-01", "Ads", "US", None, None, None),
    (1, "purchase", None, "2024-03-01 02:00:00", "2024-03-01 03:00:00", "2024-03-01 03:30:00", None, "2024-03-05",
     "A", None, "Ads", "US", 100.0, 10.0, 90.0),
    (2, "purchase", None, None, None, "2024-02-10 12:00:00", None, "2024-02-10", "B", None, "Referral", "KE",
     200.0, 50.0, 150.0),
    (3, "checkout", "2024-03-05 22:00:00", "2024-03-05 23:00:00", "2024-03-06 00:00:00", None, None, None, "A", None,
     "Ads", "US", 80.0, 0.0, 80.0),
    (4, "checkout", "2024-03-05 22:00:00", "2024-03-05 23:00:00", "2024-03-06 00:00:01", None, None, None, "A", None,
     "Organic", "US", None, None, None),
    (5, "view", "2024-03-08 09:00:00", None, None, None, None, None, "B", None, "Organic", "KE", None, None, None),
    (6, "cart", None, "2024-03-07 09:00:00", None, None, None, None, "B", None, "Ads", "KE", None, None, None),
    (7, "view", "garbage", None, None, None, None, None, "A", None, "Direct", "US", None, None, None),
    (8, "purchase", "2024-01-05 00:00:00", "2024-01-05 01:00:00", "2024-01-05 02:00:00", "2024-01-05 04:00:00",
     None, None, "B", None, "Ads", None, 300.0, 0.0, 300.0),
    (8, "purchase", "2024-01-06 00:00:00", None, None, "2024-01-06 06:00:00", None, None, "A", None, "Ads", None,
     120.0, 20.0, 100.0),
    (None, "purchase", None, None, None, "2024-03-02 00:00:00", None, None, "A", None, "Ads", "US", 999.0, 0.0, 999.0),
]
EDGE_AS_OF = "2024-03-10 00:00:00"


def raw_events(spark, rows, start_seq: int = 1, ingested_at: str = "2024-03-10 00:00:00"):
    """A raw event table from (customer_id, ..., final_price) tuples; event_seq follows row order."""
    from pyspark.sql import functions as F

    ddl = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RAW_EVENT_SCHEMA.fields if f.name != "ingested_at"
    )
    data = [(start_seq + i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(data, ddl)
    return df.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp_ntz")).select(*RAW_COLUMNS)
