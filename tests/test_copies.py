"""Copies that are brought up to date or repaired part by part."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import compare
from ledgerline.plans import jobs
from ledgerline.sources.parts import PartTable, bucket, number_range

KINDS = "k string, a string, b long"


def files_by_part(table):
    found = table.spark.read.parquet(table.path).select("part", F.input_file_name()).distinct().collect()
    parts = {}
    for part, name in found:
        parts.setdefault(part, set()).add(name)
    return parts


def test_sync_reports_changes_and_rewrites_only_their_parts(spark, scratch):
    old = [(f"k{i}", f"v{i}", i) for i in range(300)]
    new = [r for r in old if r[0] != "k7"] + [("new", None, None)]
    new = [(k, None, b) if k == "k9" else (k, a, b) for k, a, b in new]
    source = spark.createDataFrame(new, KINDS)
    copy = PartTable(spark, scratch, source.schema, bucket("k", 64))
    copy.write(spark.createDataFrame(old, KINDS))
    before = files_by_part(copy)
    changes = jobs.sync_by_key(source, copy, ["k"])
    assert {(r.k, r.change, r.old_a, r.new_a, r.old_b, r.new_b) for r in changes.collect()} == {
        ("k7", "delete", "v7", None, 7, None), ("k9", "update", "v9", None, 9, 9), ("new", "insert", None, None, None, None)
    }
    assert sorted(map(repr, copy.read().collect())) == sorted(map(repr, source.collect()))
    after = files_by_part(copy)
    assert sum(after.get(p) != names for p, names in before.items()) <= 3
    assert jobs.sync_by_key(source, copy, ["k"]).count() == 0 and files_by_part(copy) == after


def test_sync_empties_a_copy_and_fills_a_missing_one(spark, scratch):
    rows = spark.createDataFrame([("a", "x", 1), ("b", None, None)], KINDS)
    copy = PartTable(spark, scratch, rows.schema, bucket("k", 4))
    assert {r.change for r in jobs.sync_by_key(rows, copy, ["k"]).collect()} == {"insert"} and copy.read().count() == 2
    assert {r.change for r in jobs.sync_by_key(rows.limit(0), copy, ["k"]).collect()} == {"delete"} and copy.read().count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_repair_equals_a_count_of_every_row(spark, scratch, seed):
    rng = random.Random(seed)
    row = lambda: (rng.choice([None, *range(40)]), rng.choice([None, "", "x", "X"]), rng.choice([None, 1]))
    held = [row() for _ in range(500)]
    wanted = [r for r in held if rng.random() > 0.02] + [row() for _ in range(9)] + held[:3]
    source = spark.createDataFrame(wanted, "n long, a string, b long")
    copy = PartTable(spark, scratch, source.schema, number_range("n", 5))
    copy.write(spark.createDataFrame(held, source.schema))
    missing, surplus = Counter(wanted) - Counter(held), Counter(held) - Counter(wanted)
    want = {n: (sum(c for r, c in missing.items() if r[0] == n), sum(c for r, c in surplus.items() if r[0] == n))
            for n in {r[0] for r in [*missing, *surplus]}}
    assert {r.n: (r.n_missing, r.n_surplus) for r in jobs.repair_copy(source, copy, "n").collect()} == want
    assert Counter(map(tuple, copy.read().collect())) == Counter(wanted)
    assert jobs.repair_copy(source, copy, "n").count() == 0


def test_sums_tell_nulls_empty_text_and_repeats_apart(spark):
    a = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, "r", "r"), (4, "s", "t")], "g int, a string, b string")
    b = spark.createDataFrame([(1, "x", None), (2, None, None), (3, "r", "r"), (3, "r", "r"), (4, "s", "t")], "g int, a string, b string")
    assert sorted(r[0] for r in compare.differing_groups(a, b, F.col("g"), ["a", "b"]).collect()) == [1, 2, 3]
