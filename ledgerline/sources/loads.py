"""Tables filled from folders of staged shards by loads that can stop and be repeated.

Every load writes its rows to a folder of its own, and then one log row for each shard to
another.  Spark marks a finished write with a ``_SUCCESS`` file, and that of the log is
what makes the load count: readers take the rows of logged loads only.  So rows and log
entries appear together or not at all.  What a stopped load left behind is never read and
may be removed by whatever rule the storage has for old files.

The log knows a shard by its contents, not by its name or time.  A folder exported once
more with the same shards adds nothing, and of two equal shards in one folder both count.
One load runs at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.compare import summed_up
from ledgerline.sources import files, staging

LOG = "source string, file_name string, content string"


@dataclass
class LoadedTable:
    """Rows with the columns of ``schema`` in ``<path>/rows``, one log row for each loaded
    shard in ``<path>/shards``."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def _committed(self, part: str, schema: T.StructType) -> DataFrame:
        loads = files.committed(self.spark, f"{self.path}/shards", "load")
        if not loads:
            return self.spark.createDataFrame([], schema)
        layout = T.StructType([*schema.fields, T.StructField("load", T.LongType())])
        return self.spark.read.schema(layout).parquet(f"{self.path}/{part}").where(F.col("load").isin(loads)).select(*schema.names)

    def read(self) -> DataFrame:
        return self._committed("rows", self.schema)

    def log(self) -> DataFrame:
        """The loaded shards: ``source``, ``file_name`` and ``content``."""
        return self._committed("shards", T.StructType.fromDDL(LOG))

    def append(self, rows: DataFrame, shards: DataFrame | None = None) -> None:
        """Add rows and the log entries of the shards they come from, if any, as one."""
        number = max(files.numbered(self.spark, f"{self.path}/rows", "load"), default=-1) + 1
        rows.select(*self.schema.names).write.parquet(f"{self.path}/rows/load={number}")
        self._log(number, self.spark.createDataFrame([], LOG) if shards is None else shards)

    def _log(self, number: int, shards: DataFrame) -> None:
        shards.write.parquet(f"{self.path}/shards/load={number}")


def shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` and ``content`` of every shard that has lines: their number and hash
    sums.  Lines are read in parallel, also those of one large shard, and not parsed."""
    lines = spark.read.option("lineSep", "\n").text(folder).select("value", F.col("_metadata.file_name").alias("file_name"))
    return summed_up(lines, F.col("file_name"), ["value"]).select(
        F.col("group").alias("file_name"), F.concat_ws("-", "sums.*").alias("content")
    )


def load_folder(table: LoadedTable, folder: str, *, source: str | None = None, shards_at_once: int = 1000) -> int:
    """Load the CSV shards of ``folder`` that ``table`` doesn't hold yet and return their
    number.  Each ``shards_at_once`` of them are committed together.

    The log names the folder by ``source``, by default the last part of its path, which says
    the table and window it was exported for.  A line that doesn't fit the schema fails the
    load; what was committed before stays, and a repeated load goes on from there."""
    spark, source = table.spark, source or folder.rstrip("/").rpartition("/")[2]
    held = table.log().where(F.col("source") == source).groupBy("content").agg(F.count(F.lit(1)).alias("held"))
    copies = Window.partitionBy("content").orderBy("file_name")
    todo = (
        shard_contents(spark, folder).withColumn("copy", F.row_number().over(copies)).join(held, "content", "left")
        .where(F.col("copy") > F.coalesce("held", F.lit(0))).select("file_name", "content").orderBy("file_name").collect()
    )  # a name per shard, as Spark's own file listing
    for shards in batched(todo, shards_at_once):
        rows = staging.read_csv(spark, [f"{folder}/{s.file_name}" for s in shards], table.schema)
        table.append(rows, spark.createDataFrame([(source, *s) for s in shards], LOG))
    return len(todo)
