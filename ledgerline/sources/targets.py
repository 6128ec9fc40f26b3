"""Serving-table targets the jobs write to: Parquet folders or JDBC tables.

Both kinds offer the same operations, so each job takes its target as an
argument: ``write`` (append, replace or fail), ``read``, ``replace_days``
(swap whole UTC days of the table's filter column) and ``delete_days``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.windows import DateLike, as_date, epoch_utc_date, utc_date
from ledgerline.session import remove_staged, work_dir
from ledgerline.sources import jdbc, serving

MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def day_of_timestamp(column: str) -> Callable[[], Column]:
    """Partition rule: the UTC day of a timestamp column."""
    return lambda: utc_date(column)


def day_of_epoch(column: str) -> Callable[[], Column]:
    """Partition rule: the UTC day of an epoch-seconds column."""
    return lambda: epoch_utc_date(column)


@dataclass
class ParquetTable:
    """A Parquet serving table, partitioned by the UTC day of ``day_column``
    (unpartitioned when ``day_column`` is None).  Without a ``schema``, the table
    takes the columns of the first result written to it.  ``gather_days`` brings each
    day's rows together before a write, so that a backfill doesn't leave a file per
    task and day; adaptive execution splits large days over several tasks."""

    spark: SparkSession
    path: str
    schema: T.StructType | None = None
    day_column: str | None = None
    day_rule: Callable[[], Column] | None = None
    gather_days: bool = False

    def __post_init__(self):
        if self.day_column and self.day_rule is None:
            kind = {f.name: f.dataType for f in self.schema.fields}[self.day_column]
            self.day_rule = (
                day_of_epoch(self.day_column) if isinstance(kind, T.LongType) else day_of_timestamp(self.day_column)
            )

    def _rows(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def write(self, df: DataFrame, mode: str = "append", *, max_records_per_file: int = 1_000_000) -> None:
        if self.schema is None:
            self.schema = df.schema
        rows = self._rows(df)
        spark_mode = MODES[mode]
        if spark_mode == "errorifexists" and serving.exists(self.spark, self.path):
            raise FileExistsError(f"target {self.path} already exists")
        if self.day_column:
            rows = rows.withColumn(serving.DAY, self.day_rule())
            if self.gather_days:
                rows = rows.hint("rebalance", F.col(serving.DAY))
            (
                rows
                .write.mode(spark_mode)
                .option("partitionOverwriteMode", "static")
                .option("maxRecordsPerFile", max_records_per_file)
                .partitionBy(serving.DAY)
                .parquet(self.path)
            )
        else:
            rows.write.mode(spark_mode).option("maxRecordsPerFile", max_records_per_file).parquet(self.path)

    def read(self) -> DataFrame:
        if self.day_column:
            return serving.read(self.spark, self.path, self.schema)
        if not serving.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace_days(self, staged: DataFrame, days: Iterable[DateLike]) -> None:
        self._need_days()
        serving.replace_days(
            self.spark, self._rows(staged), self.path, self.schema, self.day_rule(), [as_date(d) for d in days]
        )

    def delete_days(self, days: Iterable[DateLike], column: str | None = None) -> None:
        """Delete rows whose ``column`` falls on one of ``days`` (UTC); NULLs stay.

        On the partition column this clears whole partitions.  On another
        column the kept rows are staged under the checkpoint folder and written
        back over the table, which costs a full rewrite.
        """
        days = [as_date(d) for d in days]
        if column in (None, self.day_column) and self.day_column:
            serving.clear_days(self.spark, self.path, self.schema, days)
            return
        if column is None:
            raise ValueError(f"{self.path} has no day partitioning; name the column to delete by")
        kind = {f.name: f.dataType for f in self.schema.fields}[column]
        day = epoch_utc_date(column) if isinstance(kind, T.LongType) else utc_date(column)
        staging = work_dir(self.spark, "rewrite")
        serving.rewrite_without(
            self.spark, self.path, self.schema, day.isin(*days), staging, partitioned=bool(self.day_column),
        )
        remove_staged(self.spark, staging)

    def _need_days(self):
        if not self.day_column:
            raise ValueError(f"{self.path} has no day partitioning")


@dataclass
class JdbcTable:
    """A relational serving table reached over JDBC."""

    spark: SparkSession
    url: str
    table: str
    schema: T.StructType
    day_column: str | None = None
    properties: dict = field(default_factory=dict)
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE

    def write(self, df: DataFrame, mode: str = "append") -> None:
        """Exactly-once write through a staging table (see :mod:`ledgerline.sources.jdbc`)."""
        jdbc.append_rows(
            self.spark, df.select(*[f.name for f in self.schema.fields]), self.url, self.table,
            mode=MODES[mode], batch_size=self.batch_size, properties=self.properties,
        )

    def read(self) -> DataFrame:
        return jdbc.read_table(self.spark, self.url, self.table, properties=self.properties, schema=self.schema)

    def _is_epoch(self, column: str) -> bool:
        return isinstance({f.name: f.dataType for f in self.schema.fields}[column], T.LongType)

    def replace_days(self, staged: DataFrame, days: Iterable[DateLike]) -> None:
        """Swap a contiguous run of days in one database transaction."""
        days = sorted(as_date(d) for d in days)
        if not contiguous(days):
            raise ValueError("JDBC day swaps take a contiguous run of days")
        jdbc.replace_window(
            self.spark, staged.select(*[f.name for f in self.schema.fields]), self.url, self.table,
            self.day_column, days[0], days[-1], batch_size=self.batch_size, properties=self.properties,
            epoch_seconds=self._is_epoch(self.day_column),
        )

    def delete_days(self, days: Iterable[DateLike], column: str | None = None) -> None:
        days = sorted(as_date(d) for d in days)
        if not contiguous(days):
            raise ValueError("JDBC day deletes take a contiguous run of days")
        column = column or self.day_column
        jdbc.delete_window(
            self.spark, self.url, self.table, column, days[0], days[-1],
            properties=self.properties, epoch_seconds=self._is_epoch(column),
        )


def contiguous(days: Iterable[dt.date]) -> bool:
    days = sorted(days)
    return all((b - a).days == 1 for a, b in zip(days, days[1:]))
