"""One large shard read in byte ranges."""

import os
import random
from collections import Counter

import pytest

from ledgerline.schemas import INPUT_SCHEMAS
from ledgerline.sources import staging
from ledgerline.sources.split_csv import read_split_csv
from ledgerline.sources.tables import Tables


@pytest.fixture()
def small_ranges(spark):
    for name, value in (("spark.sql.files.maxPartitionBytes", "400"), ("spark.sql.files.openCostInBytes", "0")):
        spark.conf.set(name, value)
    yield
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(name)


def test_records_across_many_ranges_equal_one_task(spark, scratch, small_ranges):
    rng = random.Random(4)
    text = lambda: rng.choice([None, "", "\\N", '"', '""\n', "a\r\nb", "x,y", " é ", "\n" * rng.randrange(9), "long\n\"line\n" * rng.randrange(150)])
    rows = [(text(), rng.choice([None, rng.randrange(99)]), text()) for _ in range(400)]
    df = spark.createDataFrame(rows, "a string, n long, b string")
    staging.export_csv(df.coalesce(1), scratch)
    got = read_split_csv(spark, scratch, df.schema)
    assert spark.read.text(scratch).rdd.getNumPartitions() > 50
    assert Counter(map(tuple, got.collect())) == Counter(rows) == Counter(map(tuple, staging.read_csv(spark, scratch, df.schema).collect()))


def test_every_type_comes_back(spark, data_dir, scratch):
    tokens = Tables(spark, os.path.join(data_dir, "odd")).transactions
    staging.export_csv(tokens, scratch)
    got = read_split_csv(spark, scratch, INPUT_SCHEMAS["transactions"])
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, tokens.collect()))


def test_an_unreadable_record_fails_the_read(spark, scratch):
    staging.export_csv(spark.createDataFrame([("a", "x"), ("b", "1")], "a string, n string"), scratch)
    with pytest.raises(Exception, match="MALFORMED"):
        read_split_csv(spark, scratch, spark.createDataFrame([], "a string, n long").schema).collect()
