"""NFT owners and transfer amounts against SQL, and on small rows made up for the test."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import frame, same_bag, ts
from ledgerline import entrypoints
from ledgerline.operators import tokens


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (entrypoints.nft_owners, tokens.NFT_OWNERS_SQL), (entrypoints.token_transfer_amounts, tokens.TRANSFER_AMOUNTS_SQL)])
def test_same_as_sql(spark, folder, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for name in ("token_transfers", "tokens", "contracts"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    got = job(spark, root)
    rows = got.withColumns({n: F.col(n).cast("string") for n, t in got.dtypes if t == "timestamp"}).collect()
    times = ", ".join(f"strftime({n}, '%Y-%m-%d %H:%M:%S') AS {n}" for n, t in got.dtypes if t == "timestamp")
    want = db.execute(f"SELECT * REPLACE ({times}) FROM ({sql})").fetchall()
    assert len(want) > 0
    assert same_bag([tuple(x[:19] if n in ("last_transfer", "block_timestamp") and x else x for n, x in zip(got.columns, r)) for r in rows], want)


def test_last_transfer_decides_the_owner(spark):
    move = lambda block, log, tx, to, value="1": {
        "token_address": "0xn", "value": value, "transaction_hash": tx, "log_index": log, "block_number": block,
        "to_address": to, "block_timestamp": ts("2024-03-01 00:00:00")}
    transfers = frame(spark, "token_transfers", [
        move(9, 1, "0xb", "late"), move(2, 7, "0xa", "early"), move(9, 1, "0xb", "late"), move(9, 1, "0xa", "tie"),
        move(1, 1, "0xc", "other", "01"), move(1, 2, "0xc", "none", None)])
    contracts = frame(spark, "contracts", [{"address": "0xn", "is_erc721": True}] * 2 + [{"address": "0xn", "is_erc721": None}])
    owners = {r.token_id: (r.owner, r.n_transfers) for r in tokens.nft_owners(transfers, contracts).collect()}
    assert owners == {"1": ("late", 3), "01": ("other", 1)}


def test_amounts_need_whole_numbers(spark):
    cases = [("15", "1", 1.5), ("1" + "0" * 77, "77", 1.0), ("1" + "0" * 78, "78", None), ("5", "255", 5e-255), ("5", "256", None),
             ("5", "0002", 0.05), ("5\n", "0", None), ("5", "1\n", None), ("-5", "0", None), ("5", None, None), ("", "0", None),
             ("٥", "0", None), ("5", "1.0", None), (None, "0", None)]
    rows = spark.createDataFrame([(i, v, d) for i, (v, d, _) in enumerate(cases)], "i int, v string, d string")
    got = rows.select("i", tokens.in_token_units(F.col("v"), F.col("d")).alias("a")).orderBy("i").collect()
    assert [r.a for r in got] == [c[2] for c in cases]
