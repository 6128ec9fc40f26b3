"""File-system helpers on the cluster's file system (HDFS, object stores, local).

They go through Hadoop's ``FileSystem`` on the driver, as Spark's own file
index does, and touch metadata only.  They need a classic (non-Connect)
session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def direct_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and length of each regular file directly inside ``path``."""
    fs, hpath = _fs(spark, path)
    return [(st.getPath().getName(), int(st.getLen())) for st in fs.listStatus(hpath) if st.isFile()]


def numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N, in order, of the folders ``<name>=N`` directly inside ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    entries = (st.getPath().getName().partition("=") for st in fs.listStatus(hpath))
    return sorted(int(n) for key, _, n in entries if key == name and n.isdigit())


def committed(spark: SparkSession, folder: str, name: str, after: int = -1) -> list[int]:
    """Those of :func:`numbered` above ``after`` whose write was committed (Spark then leaves
    a ``_SUCCESS`` file)."""
    return [n for n in numbered(spark, folder, name) if n > after and exists(spark, f"{folder}/{name}={n}/_SUCCESS")]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder and everything under it.  Callers pass only folders they made."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
