"""Large staged CSV shards read by many tasks each.

A value may hold line breaks, so a task that begins in the middle of a shard can't see
whether a line begins a record.  The number of quotes before it tells: it is even exactly
at the start of a record (a quote within a value is written twice).

Spark's text reader cuts the shards into byte ranges and deals their lines out.  A first
pass counts the quotes of each range, a few numbers in all, and so finds which ranges begin
within a value.  A second pass joins lines into records, task by task.  Only the pieces of
records that cross from one range into the next, at most two for each range, are brought
together from different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import cut_lineage, session_conf
from ledgerline.sources.staging import READ_OPTIONS, decode_text

PLACE = "file string, begin long"  # a byte range: its shard, and where it begins


def _ranges(lines: DataFrame) -> DataFrame:
    """Every byte range that has lines, and whether it begins within a value."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    return lines.groupBy("file", "begin").agg(F.sum(quotes).alias("quotes")).select(
        "file", "begin", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("within")
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, and pieces of records that begin or end in another range.  ``piece`` is NULL
    for a whole record, 0 for the rest of an earlier one, 1 for the beginning of one."""
    place, open_lines, piece = None, [], None
    names = ["file", "begin", "piece", "record"]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

    def left() -> list[tuple]:
        """What stays open at the end of a range."""
        return [(*place, 1 if piece is None else piece, "\n".join(open_lines))] if open_lines else []

    for lines in batches:
        rows = []
        for file, begin, within, value in zip(*(lines.column(c).to_pylist() for c in ("file", "begin", "within", "value")), strict=True):
            if (file, begin) != place:
                rows += left()
                place, open_lines, piece, odd = (file, begin), [], 0 if within else None, within
            open_lines.append(value)
            odd ^= value.count('"') % 2 == 1
            if not odd:
                rows.append((file, begin, piece, "\n".join(open_lines)))
                open_lines, piece = [], None
        yield batch(rows)
    yield batch(left())


def read_split_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The same rows as :func:`staging.read_csv`, however few and large the shards are.  A
    record that doesn't fit the schema fails the read."""
    text = spark.read.option("lineSep", "\n").text(folder)
    lines = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin"))
    # Both passes need the same ranges, so their size must not follow from the cores at hand.
    with session_conf(spark, spark__sql__files__minPartitionNum="1"):
        ranges = cut_lineage(_ranges(lines), "csv-ranges")
        # One row for each range of many megabytes: broadcast, since moved lines would lose their order.
        known = lines.join(F.broadcast(ranges), ["file", "begin"], "left").select(
            "file", "begin", F.coalesce("within", F.raise_error(F.lit("the shards changed while they were read")).cast("boolean")).alias("within"), "value"
        )
        found = cut_lineage(known.mapInArrow(_join_lines, f"{PLACE}, piece int, record string"), "csv-records")
    # The beginning of a record and what follows it in later ranges have the same number.
    order = Window.partitionBy("file").orderBy("begin", "piece")
    pieces = found.where("piece IS NOT NULL").withColumn("number", F.sum("piece").over(order))
    in_order = F.array_sort(F.collect_list(F.struct("begin", "piece", "record")))
    whole = pieces.groupBy("file", "number").agg(F.array_join(F.transform(in_order, lambda p: p["record"]), "\n").alias("record"))
    records = found.where("piece IS NULL").select("record").unionByName(whole.select("record"))
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("multiLine", "lineSep", "enforceSchema")}
    parsed = records.select(F.from_csv("record", schema.toDDL(), options | {"mode": "FAILFAST"}).alias("row"))
    return decode_text(parsed.select("row.*"), schema)
