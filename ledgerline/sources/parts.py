"""Parquet tables divided into parts that can be replaced one by one.

The part of a row follows from the row: a hash bucket of its key, or a range of block
numbers.  Bringing a copy up to date then rewrites the parts that hold changed rows, and
the files of all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import serving

PART = T.StructField("part", T.LongType())


def bucket(key: str, buckets: int) -> Column:
    """Rows with equal keys share one of ``buckets`` parts."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def number_range(column: str, width: int) -> Column:
    """Rows whose ``column`` falls in the same stretch of ``width`` numbers share a part;
    so do those where it is NULL."""
    return F.coalesce(F.floor(F.col(column) / F.lit(width)), F.lit(-1)).cast("long")


@dataclass
class PartTable:
    """A table at ``path`` with the columns of ``schema``, whose rows lie in part ``rule``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    rule: Column

    def write(self, df: DataFrame, mode: str = "errorifexists") -> None:
        rows = df.select(*self.schema.names).withColumn(PART.name, self.rule).hint("rebalance", F.col(PART.name))
        rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(PART.name).parquet(self.path)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given parts (no others are opened), or of all."""
        if not serving.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, PART])).parquet(self.path)
        return (rows if parts is None else rows.where(F.col(PART.name).isin(*parts))).select(*self.schema.names)

    def replace(self, df: DataFrame, parts: Iterable[int]) -> None:
        """Make the given parts hold exactly the rows of ``df``, which must not be read from
        this table and must lie in them.  Running it again after a failure gives the same."""
        self.write(df, "overwrite")
        filled = {r[0] for r in df.select(self.rule).distinct().collect()}  # a number per part at most
        serving.clear_partitions(self.spark, self.path, self.schema, PART, set(parts) - filled)
