"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions; the UI is off because jobs run unattended.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

#: A split of 128 MB of Parquet holds some gigabytes of rows.
PARTS_PER_INPUT_SPLIT = 8
#: Stored events that one part of a stream's state takes in, about 200,000 of them.
BYTES_PER_PART = 4 << 20


def build_session(master: str | None = None, app_name: str = "funnelscope", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where none is named, a local session gets a temporary folder; on a cluster
    that is an error, since executors do not see each other's local folders.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not sc.master.partition("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="funnelscope-"))
    return configured or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return it read from there.

    For inputs read several times by one operator: the work upstream of them
    runs once, and the lineage is cut, so a lost executor does not replay it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def parts_of_files(spark: SparkSession, pattern: str) -> int:
    """In how many parts to deal out the rows of all files that match: more, the larger they are."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(target) or ())
    return max(min(200, -(-size // BYTES_PER_PART)), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by its keys, in more parts the larger it is.

    For grouping rows of which few share their keys. Summing up within each input file
    first would gain nothing and hold nearly all of its rows in memory; and a number of
    parts that is fixed for all tables makes those of a large one large.
    """
    session = df.sparkSession
    # Up to 200 parts, Spark writes rows straight to them and buffers none.
    parts = min(200, PARTS_PER_INPUT_SPLIT * df.rdd.getNumPartitions())
    return df.repartition(max(parts, int(session.conf.get("spark.sql.shuffle.partitions"))), *keys)
