"""The main job: raw funnel events to the persisted prepared-journey table.

The table is written partitioned by ``order_month``, so reports filtered on
a period read only the months they need. A rerun replaces the table whole.
Re-delivered copies of an event are absorbed by the journey collapse (its
maximum and first-by-event-number reducers give the same row with or without
a copy), which saves a shuffle of every event on its event number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.operators.journey import PREPARED_COLUMNS, prepare_journeys
from funnelscope.sources.events import read_funnel_events, typed_events
from funnelscope.sources.tables import replace_table


def write_prepared_journeys(events: DataFrame, as_of, path: str) -> None:
    """Compute prepared journeys from typed events and write them to ``path``, in place of an earlier table."""
    journeys = prepare_journeys(events, as_of).hint("rebalance", F.col("order_month"))  # few files for each month
    replace_table(events.sparkSession, path, journeys.write.partitionBy("order_month").parquet)


def read_prepared_journeys(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, columns in their usual order."""
    return spark.read.parquet(path).withColumn("order_month", F.col("order_month").cast("string")).select(*PREPARED_COLUMNS)


def build_prepared_journeys(spark: SparkSession, data_dir: str, as_of, path: str) -> DataFrame:
    """Run the main job over ``data_dir`` and return the table as stored at ``path``."""
    write_prepared_journeys(typed_events(read_funnel_events(spark, data_dir)), as_of, path)
    return read_prepared_journeys(spark, path)
