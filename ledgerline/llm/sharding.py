"""Documents dealt over shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone: no table of
shards is kept, and workers that never met agree.  The hash jumps from shard to shard as
if shards were appended one by one, and its last jump is the answer.  So appending one
shard to n moves about one document in n + 1, always into the new shard and never
between old ones.

Within its shard every document has a slot.  Each task numbers what it reads, and the
counts of the tasks before it are added, so no shard is gathered or sorted anywhere and
texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import staged


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key (jump consistent hash of
    Lamping and Veach)."""
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys))
    going = np.arange(len(keys))
    while len(going):
        shard[going] = ahead[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[going] = (shard[going] + 1) * (float(1 << 31) / ((state[going] >> np.uint64(33)) + np.uint64(1)))
        going = going[ahead[going] < shards]
    return shard.astype(np.int32)


def deal(docs: DataFrame, shards: int, key: Column | str = "doc_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``size`` (bytes of the text and 1), ``text_crc32``,
    ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard``, the shard
    once one more is appended.

    ``key`` decides the shard: an id, or a digest of the text to keep equal texts together.
    Rows of one key, those without a key too, share a shard.  A null text counts as empty."""
    key = docs[key] if isinstance(key, str) else key
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(key).alias("key"), F.spark_partition_id().alias("part"),
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            shard, grown = jump(keys, shards), jump(keys, shards + 1)
            order, sizes = np.argsort(shard, kind="stable"), np.bincount(shard, minlength=shards)
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) + np.repeat(seen - np.cumsum(sizes) + sizes, sizes)
            seen += sizes
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "size", "text_crc32", "part")), *map(pa.array, (shard, grown, place))],
                ["doc_id", "size", "text_crc32", "part", "shard", "grown_shard", "place"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    numbered = staged(rows.mapInArrow(
        number, f"doc_id {id_type}, size long, text_crc32 long, part int, shard int, grown_shard int, place long"
    ), "shards")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = numbered.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin")
    )
    return numbered.join(begins, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place")).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id") -> None:
    """Write whole rows to one subfolder of ``folder`` for each shard.  The folder column is
    ``shard``, with underscores before it where ``docs`` has a column of that name."""
    taken, name = {c.lower() for c in docs.columns}, "shard"
    while name in taken:
        name = f"_{name}"

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy().view(np.uint64), shards))

    docs.withColumn(name, shard_of(F.xxhash64(docs[key]))).write.partitionBy(name).parquet(folder)
