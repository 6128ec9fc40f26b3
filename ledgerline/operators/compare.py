"""What differs between a table and its copy, found without moving what agrees.

Both sides are first summed up by group: the number of rows and sums of two 64-bit hashes
of every row, which don't depend on the order of rows but on how often each occurs.  Tasks
add up what they read, so this pass shuffles a few numbers for each group, never rows.
Groups can be nested: coarse ones are compared first, and finer ones only within those
that differ.  Rows are compared, exactly, only where the finest groups differ.

Two groups that differ agree in all sums with a chance of about 1 in 2^128.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summed_up(df: DataFrame, by: Column, columns: list[str]) -> DataFrame:
    """``group``, the value of ``by``, with its row count and hash sums.  NULL differs from
    every value, and rows without a group form one of their own."""
    # A NULL leaves Spark's hash as it is, so the hash also takes in which columns are NULL.
    cells = [*(F.col(c) for c in columns), *(F.col(c).isNull() for c in columns)]
    halves = []
    for salt in (0, 1):
        row = F.xxhash64(F.lit(salt), *cells)
        halves += [row.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(row, 32)]
    return df.groupBy(by.alias("group")).agg(F.struct(F.count(F.lit(1)), *map(F.sum, halves)).alias("sums"))


def differing_groups(source: DataFrame, copy: DataFrame, by: Column, columns: list[str]) -> DataFrame:
    """The groups (``group``) whose rows are not the same in both tables."""
    a, b = summed_up(source, by, columns), summed_up(copy, by, columns).withColumnsRenamed({"group": "g", "sums": "s"})
    return a.join(b, a["group"].eqNullSafe(b["g"]), "full").where(~F.col("sums").eqNullSafe(F.col("s"))).select(
        F.when(F.col("sums").isNull(), F.col("g")).otherwise(F.col("group")).alias("group")
    )


def keyed_changes(source: DataFrame, copy: DataFrame, key: list[str]) -> DataFrame:
    """One row for each key whose row differs: the key, ``change`` (``insert``: only in
    ``source``, ``update`` or ``delete``), and ``old_`` and ``new_`` values of the other columns.
    Keys are not NULL and occur once in each table."""
    values = [c for c in source.columns if c not in key]
    new = source.select(*key, F.struct(*values).alias("_new"))
    old = copy.select(*key, F.struct(*values).alias("_old"))
    return new.join(old, key, "full").where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
        *key,
        F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update").alias("change"),
        *[F.col(f"_old.{c}").alias(f"old_{c}") for c in values], *[F.col(f"_new.{c}").alias(f"new_{c}") for c in values],
    )


def bag_difference(source: DataFrame, copy: DataFrame, by: str) -> DataFrame:
    """For each value of ``by`` where the tables differ: ``n_missing`` rows to add to ``copy``
    and ``n_surplus`` rows to remove from it.  Equal rows count as often as they occur."""
    columns = source.columns
    counted = lambda df, sign: df.groupBy(*columns).agg((sign * F.count(F.lit(1))).alias("_n"))
    rows = reduce(DataFrame.unionByName, [counted(source, 1), counted(copy.select(*columns), -1)])
    return (
        rows.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
        .groupBy(by).agg(F.sum(F.greatest("_n", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("n_surplus"))
    )
