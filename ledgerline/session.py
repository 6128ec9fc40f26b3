"""Session settings and the shared work folder.

Jobs that stage data, cut lineage or keep streaming progress write under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder
is shared storage; a job never falls back to a machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import files


# Session settings these jobs are designed for on a large cluster.  Adaptive
# execution (on by default) splits skewed join partitions, such as a token that
# carries a large share of all transfers, and coalesces small shuffle
# partitions.  The initial shuffle width is set for multi-terabyte windows
# (about 2 TB at 256 MB per partition) and coalesced down for small ones, so a
# task's share of a join or aggregation fits executor memory without spilling
# much.  The RocksDB state store keeps streaming dedup state on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_utc(spark: SparkSession) -> None:
    """All days and hours in this package are UTC days and hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session settings (``__`` stands for a dot) and put the old values back."""
    names = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (shared storage); the job fails rather than
    guess.  Only a single-machine ``local`` session without one gets a fresh
    temporary folder, recorded in the session for later calls.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs that stage data"
        )
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it
    back: a durable copy that ends the lineage and fixes any random values.
    Returns the copy and its folder, which the caller may remove when done."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def cut_lineage(df: DataFrame, label: str) -> DataFrame:
    """:func:`stage`, keeping the copy for as long as the session lives."""
    return stage(df, label)[0]


def remove_staged(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created with :func:`stage`, once nothing
    reads it any more.  Only folders under this package's work root qualify."""
    root = f"{checkpoint_root(spark)}/ledgerline/"
    if not path.startswith(root):
        raise ValueError(f"{path} is not a staging folder of this package")
    files.remove_tree(spark, path)
