"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import session_conf, stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back.  Its shuffle files
    go as soon as the copy is written, so a job of many steps needs the disk of its
    largest step, not of their sum."""
    with session_conf(df.sparkSession, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true"):
        return stage(df, label)[0]


def read_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, null text as empty; other columns, whatever their
    names, stay out of the operators."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def small_batches(spark: SparkSession) -> None:
    """Rows of this session go to Python tasks in batches of at most 8 MB, or of one row.
    Spark's own limit is 64 MB, of which a task holds several copies at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts take at most ``size`` bytes, or that
    are one row.  What a task makes of a piece, such as a Python object for every word,
    takes many times the room of the texts."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.  Pure ASCII text takes
    Spark's faster ``lower``, which does the same there."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``rejected`` (one column).  The ids are
    written first, so Spark knows their size and broadcasts them only if they are few.
    Rows without an id stay."""
    ids = staged(rejected.select(F.col(rejected.columns[0]).alias("_rejected")).distinct(), "rejected")
    return docs.join(ids, docs[id_col] == ids["_rejected"], "left_anti")
