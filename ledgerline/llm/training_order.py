"""Token ids on disk in training order.

Documents are packed into sequences of equal length.  A keyed Feistel permutation gives
every sequence its place in the training order: it maps numbers below a power of four
one to one, and a result beyond the last sequence is permuted again until it falls
within (cycle-walking).  The order is thus random, yet any place can be worked out from
the key alone, and no order is ever stored or sorted as a whole.

Sequences are dealt out by ranges of places and written as shards of fixed-size
records.  Place p is record p % shard_rows of shard p // shard_rows, so a reader can go
on from any place with one seek.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import session_conf, staged
from ledgerline.llm.storage import locate

ROUNDS = 6


def record_type(length: int) -> np.dtype:
    """A record: the document and token that the sequence begins with, how many of its
    tokens count, and the tokens."""
    return np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("n_tokens", "<i4"), ("tokens", "<u2", (length,))])


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Places of the given numbers in a keyed permutation of 0 to ``size`` - 1."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), np.uint64)[:ROUNDS]
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> np.uint64(half), out[walking] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << np.uint64(half)) | right
        walking = out >= size
    return out.astype(np.int64)


def pack(encoded: DataFrame, length: int, end_token: int) -> DataFrame:
    """Sequences of ``length`` tokens from the documents of each partition, end to end,
    each document followed by ``end_token``.  The last sequence of a partition is filled
    up with it; ``n_tokens`` leaves the filling out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, rest = record_type(length), np.zeros(0, np.uint16)
        docs, places = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the documents in ``rest``, and where each begins

        def table(n: int, filled: int) -> pa.RecordBatch:
            out = np.zeros(n, record)
            begins = np.arange(0, n * length, length)
            first = np.searchsorted(places, begins, side="right") - 1
            out["doc_id"], out["start"] = docs[first], begins - places[first]
            out["n_tokens"], out["tokens"] = length, rest[: n * length].reshape(n, length)
            out["n_tokens"][-1] -= filled
            return pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in out], pa.binary())], ["record"])

        for batch in batches:
            lists = batch.column("ids")
            ids, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 16:
                raise ValueError("token ids of 65,536 and more don't fit the records")
            docs = np.concatenate((docs, batch.column("doc_id").fill_null(-1).to_numpy()))
            places = np.concatenate((places, len(rest) + offsets[:-1] + np.arange(len(lists))))
            rest = np.concatenate((rest, np.insert(ids.astype(np.uint16), offsets[1:], end_token)))
            if n := len(rest) // length:
                yield table(n, 0)
                rest, places = rest[n * length :], places - n * length
                still = max(0, int(np.searchsorted(places, 0, side="right")) - 1)
                docs, places = docs[still:], places[still:]
        if len(rest):
            filled = length - len(rest)
            rest = np.pad(rest, (0, filled), constant_values=end_token)
            yield table(1, filled)

    return encoded.select("doc_id", "ids").mapInArrow(run, "record binary")


def write_shards(
    encoded: DataFrame, folder: str, key: str, end_token: int, length: int = 1024, shard_rows: int = 16_384, passes: int = 4
) -> int:
    """Write the documents of ``encoded`` (``doc_id`` and ``ids`` below 65,536) in training
    order to ``folder``, with a description in ``order.json``, and return the number of
    sequences.  Each pass shuffles and writes one range of places, which keeps the
    shuffle's disk use to a part of the corpus.

    A document without tokens is just its end token; a null id is recorded as -1.  An
    empty table gives no shards; an id of 65,536 or more fails the job."""
    spark = encoded.sparkSession
    with session_conf(spark, spark__sql__parquet__compression__codec="zstd"):
        sequences = staged(
            pack(encoded, length, end_token).select(
                "record", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row")
            ), "sequences",
        )
    # The written rows have fixed numbers within their parts; one count for each part makes them global.
    sizes = sequences.groupBy("part").count().orderBy("part").collect()
    total = sum(r["count"] for r in sizes)
    begins = np.cumsum([0] + [r["count"] for r in sizes])
    begin_of = {r["part"]: int(b) for r, b in zip(sizes, begins, strict=False)}

    @F.pandas_udf("long")
    def place(part: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(permute((part.map(begin_of) + row).to_numpy(), total, key))

    record = record_type(length)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = locate(folder)
        files.create_dir(base, recursive=True)
        shard, out, name = -1, None, ""

        def finish() -> None:  # a shard appears under its name only when it is complete
            if out is not None:
                out.close()
                files.move(name, f"{base}/shard-{shard:08d}.bin")

        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                if number != shard:
                    finish()
                    shard, name = number, f"{base}/{uuid.uuid4().hex}.part"
                    out = files.open_output_stream(name)
                out.write(b"".join(rows["record"]))
            yield pd.DataFrame({"n": [len(batch)]})
        finish()

    shards = -(-total // shard_rows)
    placed = sequences.select("record", place("part", "row").alias("place")).withColumn("shard", F.floor(F.col("place") / shard_rows))
    for begin in range(0, shards, max(1, -(-shards // passes))):
        end = min(shards, begin + max(1, -(-shards // passes)))
        of_pass = placed.where(F.col("shard").between(begin, end - 1))
        # Each shard is a range of places and a task; naming the task saves a look at the rows to find the ranges.
        shards_apart = of_pass.repartitionById(end - begin, (F.col("shard") - begin).cast("int"))
        staged(shards_apart.sortWithinPartitions("place").mapInPandas(write, "n long"), "written")
    files, base = locate(folder)
    files.create_dir(base, recursive=True)
    with files.open_output_stream(f"{base}/order.json") as out:
        out.write(json.dumps({"sequences": total, "length": length, "shard_rows": shard_rows, "record_bytes": record.itemsize}).encode())
    return total


def read_shards(spark: SparkSession, folder: str, begin: int = 0, rows_at_once: int = 2048) -> DataFrame:
    """The sequences from place ``begin`` on: ``place``, ``doc_id``, ``start``, ``n_tokens``
    and ``tokens`` (little-endian 16-bit ids), read by range."""
    files, base = locate(folder)
    with files.open_input_file(f"{base}/order.json") as file:
        order = json.loads(file.read())
    total, shard_rows, record = order["sequences"], order["shard_rows"], record_type(order["length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = locate(folder)
        for batch in batches:
            for at in batch["id"]:
                end = min(at + rows_at_once, total)
                while at < end:
                    stop = min(end, (at // shard_rows + 1) * shard_rows)
                    with files.open_input_file(f"{base}/shard-{at // shard_rows:08d}.bin") as file:
                        data = file.read_at((stop - at) * record.itemsize, at % shard_rows * record.itemsize)
                    rows = np.frombuffer(data, record)
                    yield pd.DataFrame({
                        "place": np.arange(at, stop), "doc_id": rows["doc_id"], "start": rows["start"], "n_tokens": rows["n_tokens"],
                        "tokens": [t[:n].tobytes() for t, n in zip(rows["tokens"], rows["n_tokens"], strict=True)],
                    })
                    at = stop

    return spark.range(begin, max(begin, total), rows_at_once).mapInPandas(
        read, "place long, doc_id long, start int, n_tokens int, tokens binary"
    )
