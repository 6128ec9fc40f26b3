"""Exact sums of numbers longer than Spark's decimals, and the supply of tokens."""

import random

from helpers import frame
from pyspark.sql import functions as F

from ledgerline.functions import long_numbers
from ledgerline.operators import tokens

ZERO = tokens.ZERO_ADDRESS


def test_sums_and_differences_equal_whole_numbers(spark):
    rng = random.Random(3)
    number = lambda: rng.randrange(10 ** rng.choice([0, 1, 25, 26, 27, 52, 78])) if rng.random() < 0.8 else rng.choice([0, 10**26, 10**78 - 1])
    groups = {g: ([number() for _ in range(rng.randint(1, 40))], [number() for _ in range(rng.randint(1, 40))]) for g in range(60)}
    groups[60] = ([5], [5])
    rows = [(g, side, str(n)) for g, sides in groups.items() for side in (0, 1) for n in sides[side]]
    parts = long_numbers.parts_for(78)
    df = spark.createDataFrame(rows, "g int, side int, n string").withColumn("n", long_numbers.split_digits(F.col("n"), parts))
    total = lambda side: long_numbers.sum_parts(F.col("n"), parts, F.col("side") == side)
    sums = df.groupBy("g").agg(total(0).alias("a"), total(1).alias("b"))
    got = sums.select("g", long_numbers.to_text(F.col("a")), long_numbers.to_text(long_numbers.add(F.col("a"), long_numbers.negative(F.col("b"))))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {g: (str(sum(a)), str(sum(a) - sum(b))) for g, (a, b) in groups.items()}


def test_supply_of_odd_tokens(spark):
    def transfer(key, token, value, sender="a", receiver="b"):
        return {"transaction_hash": key, "log_index": 0, "token_address": token, "value": value, "from_address": sender, "to_address": receiver}

    huge = "9" * 78
    transfers = [transfer(f"m{i}", "t", huge, ZERO) for i in range(3)] + [
        transfer("m0", "t", huge, ZERO), transfer("x", "t", "n/a"), transfer("y", "t", None), transfer("z", "t", "7\n"),
        transfer("b", "t", "0010", "a", ZERO), transfer("w", "nft", "1"), transfer("v", "other", "1"), transfer("u", "T", "1"),
    ]
    declared = [{"address": "t", "block_number": 1, "total_supply": "5"}, {"address": "t", "block_number": 2, "total_supply": "1" + "0" * 99},
                {"address": "nft", "block_number": 1, "total_supply": "5"}, {"address": "idle", "block_number": 1, "total_supply": "-5"}]
    contracts = [{"address": "nft", "is_erc721": True}, {"address": "nft", "is_erc721": None}, {"address": "t", "is_erc721": False}]
    got = tokens.supply_check(frame(spark, "tokens", declared), frame(spark, "token_transfers", transfers), frame(spark, "contracts", contracts))
    minted = 3 * int(huge)
    assert {tuple(r) for r in got.collect()} == {
        ("t", "1" + "0" * 99, 7, 3, str(minted + 10), str(minted), "10", str(10**99 - minted + 10)),
        ("idle", "-5", 0, 0, "0", "0", "0", None),
    }
