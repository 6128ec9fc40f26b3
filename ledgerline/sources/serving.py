"""File-based serving tables: Parquet datasets partitioned by a UTC day.

A serving table is a Parquet folder partitioned by ``day`` (a date), derived on
write from the column the table is filtered by (NULL days land in Spark's
default partition and are never in a window).  Whole-day operations then touch
only the partitions of their days:

* append adds files;
* replacing a window writes the staged rows with dynamic partition overwrite,
  so every day that has new rows is swapped in one commit, and clears the
  window's days that have no new rows with a static partition overwrite;
* a range delete clears the window's partitions the same way.

Old files are removed by Spark's own overwrite commit, never by hand.  Plain
files give no atomic swap across several days: a failure between the swap and
the clearing of empty days leaves those days to the next run, which is
idempotent.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import files

DAY = "day"


def _with_day(df: DataFrame, day: Column) -> DataFrame:
    return df.withColumn(DAY, day.cast("date"))


exists = files.exists


def read(spark: SparkSession, path: str, schema: T.StructType, *, keep_day: bool = False) -> DataFrame:
    """The table's rows with the declared columns (an empty frame if it does not exist)."""
    full = T.StructType(list(schema.fields) + [T.StructField(DAY, T.DateType())])
    if not exists(spark, path):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(path)
    return df if keep_day else df.drop(DAY)


def _sql_text(text: str) -> str:
    """Escape text for a single-quoted SQL string literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _register(spark: SparkSession, path: str, schema: T.StructType, part: T.StructField) -> str:
    """Register the folder as a temporary external catalog table so that a single
    partition can be overwritten by static partition spec."""
    name = f"ledgerline_serving_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema.fields, part])
    spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet PARTITIONED BY (`{part.name}`) LOCATION '{_sql_text(path)}'")
    spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
    return name


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, part: T.StructField, values: Iterable) -> None:
    """Empty the partitions of column ``part`` with the given values, leaving every other
    partition as it is."""
    values = sorted(set(values))
    if not values or not exists(spark, path):
        return
    name = _register(spark, path, schema, part)
    try:
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        stored = {r[0] for r in spark.sql(f"SHOW PARTITIONS `{name}`").collect()}
        for v in (v for v in values if f"{part.name}={v}" in stored):
            spark.sql(
                f"INSERT OVERWRITE TABLE `{name}` PARTITION (`{part.name}` = '{v}') "
                f"SELECT {cols} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def clear_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[dt.date]) -> None:
    """Empty the given day partitions, leaving every other partition as it is."""
    clear_partitions(spark, path, schema, T.StructField(DAY, T.DateType()), days)


def replace_days(
    spark: SparkSession,
    staged: DataFrame,
    path: str,
    schema: T.StructType,
    day: Column,
    days: Iterable[dt.date],
) -> None:
    """Make the given days hold exactly ``staged``'s rows of those days.

    ``staged`` should already be written somewhere durable (a staged table), so
    that a failed source read never reaches the target.  Staged rows outside
    ``days`` are refused.
    """
    days = sorted(set(days))
    rows = _with_day(staged.select(*[f.name for f in schema.fields]), day)
    outside = rows.where(~F.col(DAY).isin(*days) | F.col(DAY).isNull())
    if not outside.isEmpty():
        raise ValueError("staged rows fall outside the days being replaced")
    # One row per day at most: bounded by the window length, not by the data.
    present = {r[DAY] for r in rows.select(DAY).distinct().collect()}
    if present:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(path)
        )
    clear_days(spark, path, schema, [d for d in days if d not in present])


def rewrite_without(
    spark: SparkSession, path: str, schema: T.StructType, drop: Column, staging: str, *, partitioned: bool = True
) -> None:
    """Remove the rows matching ``drop`` (NULL counts as not matching) from a table
    whose partitioning does not follow the predicate: the kept rows are staged
    first, then written back over the table."""
    if partitioned:
        kept = read(spark, path, schema, keep_day=True)
    else:
        kept = spark.read.schema(schema).parquet(path)
    kept.where(~F.coalesce(drop, F.lit(False))).write.mode("overwrite").parquet(staging)
    writer = spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(DAY) if partitioned else writer).parquet(path)
