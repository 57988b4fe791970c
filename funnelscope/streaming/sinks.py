"""Restart-safe sinks for aggregating streams.

An update-mode stream emits, per micro-batch, the rows whose key changed.
``batch_writer`` stores each micro-batch under ``batch_id=<n>/attempt=<id>``;
a batch replayed after a restart is written again under a new attempt with
the same rows (a replay reprocesses the same input against the same state),
and nothing is overwritten or deleted. ``latest_rows`` reads the final state:
per key, the row of the highest batch, so repeated attempts never double a
row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from funnelscope.session import path_exists, spread


def batch_writer(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        attempt = uuid.uuid4().hex[:12]
        rows.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")

    return write


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, parts: int | None = None) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``.

    A new stream keeps its state in so many ``parts``, by default the session's number
    of shuffle partitions; one that continues keeps the number it began with.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if parts is None:
        writer.start().awaitTermination()
        return
    conf, name = SparkSession.active().conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(parts))
    try:
        query = writer.start()  # takes a copy of the settings
    finally:
        conf.set(name, before)
    query.awaitTermination()


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """The rows of all batches; none where no batch has been written yet. Other read errors are raised."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(out).drop("attempt")


def latest_rows(df: DataFrame, keys) -> DataFrame:
    """Per key, the columns of the row written by the highest batch."""
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (
        spread(df, *keys)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch_id").alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
    )
