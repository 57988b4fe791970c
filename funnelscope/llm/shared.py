"""Tables and files kept in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.session import new_work_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder as Parquet and read again.

    Later steps read them as often as they like, an executor's loss costs no
    recomputation, and Spark knows the table's size when it chooses a join.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file where Spark's own readers find it, in whatever store that is."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        for i in range(0, len(content), 1 << 24):
            out.write(bytearray(content[i : i + (1 << 24)]))
    finally:
        out.close()
