"""Enrichment fan-out, ledger legs and the reports built on them."""

import os
import string

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import frame, same_bag, ts
from ledgerline.functions.windows import in_day, in_days
from ledgerline.operators import enrich, ledger
from ledgerline.session import session_conf
from ledgerline.sources.tables import Tables


def _block(spark, n_tx, n_contracts, n_tokens, block=7):
    t = frame(spark, "transactions", [
        {"hash": f"0xt{i}", "block_number": block, "block_hash": "0xb", "value": 5,
         "block_timestamp": ts("2024-03-04 10:00:00"), "transaction_index": i} for i in range(n_tx)])
    c = frame(spark, "contracts", [{"address": f"0xc{i}", "block_number": block} for i in range(n_contracts)])
    k = frame(spark, "tokens", [{"address": f"0xk{i}", "symbol": f"S{i}", "block_number": block}
                                for i in range(n_tokens)])
    return t, c, k


@pytest.mark.parametrize("n_tx,n_c,n_k,left,inner", [(2, 3, 2, 12, 12), (2, 3, 0, 6, 0), (2, 0, 2, 0, 0)])
def test_enrichment_fan_out(spark, n_tx, n_c, n_k, left, inner):
    t, c, k = _block(spark, n_tx, n_c, n_k)
    w = in_days("block_timestamp", "2024-03-04", "2024-03-05")
    assert enrich.enrich(t, c, k, w, "left").count() == left
    assert enrich.enrich(t, c, k, w, "inner").count() == inner
    fan = enrich.fanout_by_block(t, c, k, w).first()
    assert (fan.left_rows, fan.inner_rows) == (left, inner)
    if n_k == 0 and n_c:
        assert {r.token_id for r in enrich.enrich(t, c, k, w, "left").collect()} == {None}


def test_legs_edge_cases(spark):
    day = "2023-12-20"
    noon = ts("2023-12-20 12:00:00")
    tt = frame(spark, "token_transfers", [
        {"token_address": "0xnft", "value": str(10**77), "transaction_hash": "0x1", "log_index": 1,
         "block_timestamp": noon, "block_number": 1, "block_hash": "0xb"},
        {"token_address": "0xunknown", "value": "2500000", "transaction_hash": "0x2", "log_index": 1,
         "block_timestamp": noon, "block_number": 1, "block_hash": "0xb"},
        {"token_address": "0xunknown", "value": "0", "transaction_hash": "0x3", "log_index": 1,
         "block_timestamp": noon, "block_number": 1, "block_hash": "0xb"},
    ])
    ct = frame(spark, "contracts", [{"address": "0xnft", "is_erc721": True, "block_number": 1}])
    rows = {r.txn_hash: r for r in ledger.token_leg(tt, ct, in_day("block_timestamp", day)).collect()}
    assert (rows["0x1"].transfer_type, rows["0x1"].token_id, rows["0x1"].quantity) == (200, str(10**77), 1.0)
    assert (rows["0x2"].transfer_type, rows["0x2"].token_id, rows["0x2"].quantity) == (10, "0", 2.5)
    assert rows["0x3"].quantity == 0.0

    tx = frame(spark, "transactions", [
        {"hash": "0xa", "value": 0, "block_timestamp": noon},
        {"hash": "0xb", "value": 7, "to_address": None, "from_address": "0xf", "block_timestamp": noon}])
    assert [r.txn_hash for r in ledger.external_leg(tx, in_day("block_timestamp", day)).collect()] == ["0xb"]

    tr = frame(spark, "traces", [
        {"transaction_hash": h, "call_type": c, "from_address": "0xf", "to_address": to, "value": 1,
         "block_timestamp": noon}
        for h, c, to in [("c", "call", "0xt"), ("s", "staticcall", "0xt"), ("d", "delegatecall", "0xt"),
                         ("n", None, "0xt"), ("r", "call", None)]])
    assert sorted(r.txn_hash for r in ledger.internal_leg(tr, in_day("block_timestamp", day)).collect()) == ["c", "s"]

    bl = frame(spark, "blocks", [
        {"number": 1, "hash": "0x1", "timestamp": noon, "withdrawals": None},
        {"number": 2, "hash": "0x2", "timestamp": noon, "withdrawals": []},
        {"number": 3, "hash": "0x3", "timestamp": noon,
         "withdrawals": [(48, 1, "0xv", "0"), (49, 2, "0xw", "3000000")]}])
    got = sorted((r.txn_hash, r.ref_index, r.to_address, r.quantity)
                 for r in ledger.withdrawal_leg(bl, in_day("timestamp", day)).collect())
    assert got == [("48", 48, "0xv", 0.0), ("49", 49, "0xw", 3.0)]


def test_rows_without_a_contract_are_spread_over_the_lookup_join(spark):
    rows = spark.range(4000).select(
        F.concat(F.lit("0x"), "id").alias("txn"), F.when(F.col("id") % 100 == 0, F.lit("0xnft")).alias("address")
    )
    kinds = spark.createDataFrame([("0xnft", 1, 1)], "_contract string, _n_nft long, _n_plain long")
    with session_conf(
        spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__enabled="false", spark__sql__shuffle__partitions="8"
    ):
        out = ledger.expand_by_kind(rows, kinds, F.col("address"))
        tasks = out.where("address IS NULL").groupBy(F.spark_partition_id()).count().collect()
        found = {(r.address, r._is_erc721): r["count"] for r in out.groupBy("address", "_is_erc721").count().collect()}
    assert found == {(None, False): 3960, ("0xnft", True): 40, ("0xnft", False): 40}
    assert max(r["count"] for r in tasks) < 3960 / 4


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["transactions", "contracts", "tokens", "token_transfers", "traces", "blocks"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_enrichment_and_legs_match_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    t = Tables(spark, root)
    con = _duck(root)
    w = in_days("block_timestamp", "2024-03-04", "2024-03-05")
    cases = [
        (enrich.enrich(t.transactions, t.contracts, t.tokens, w, "left"), enrich.ENRICH_LEFT_SQL),
        (enrich.enrich(t.transactions, t.contracts, t.tokens, w, "inner"), enrich.ENRICH_INNER_SQL),
        (ledger.ledger_legs(t.token_transfers, t.contracts, t.transactions, t.traces, t.blocks,
                            lambda c: in_days(c, "2024-03-04", "2024-03-05")), ledger.ALL_TRANSFERS_SQL),
    ]
    for df, sql in cases:
        want = con.execute(string.Template(sql).substitute(from_date="2024-03-04", to_date="2024-03-05")).fetchall()
        assert same_bag(df.collect(), want)


def test_ledger_rows_equal_sum_of_legs_and_ids_are_unique(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    def w(c):
        return in_day(c, "2024-03-05")

    legs = [ledger.token_leg(t.token_transfers, t.contracts, w("block_timestamp")),
            ledger.external_leg(t.transactions, w("block_timestamp")),
            ledger.internal_leg(t.traces, w("block_timestamp")),
            ledger.withdrawal_leg(t.blocks, w("timestamp"))]
    full = ledger.ledger(t.token_transfers, t.contracts, t.transactions, t.traces, t.blocks, w)
    counts = full.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("d")).first()
    assert counts.n == sum(leg.count() for leg in legs) == counts.d


def test_overcount_report_agrees_with_the_fan_out(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    rep = enrich.overcount_report(t.transactions, t.contracts, t.tokens, "2024-03-01", "2024-03-14")
    e = enrich.enrich(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", "2024-03-01", "2024-03-14"))
    totals = rep.agg(F.sum("enriched_rows").alias("rows")).first()
    assert totals.rows == e.count()
    assert rep.where(F.col("enriched_value") < F.col("true_value")).count() == 0
