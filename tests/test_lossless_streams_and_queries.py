"""Streams that lose nothing, queries that open only what they name, strict parsing."""

import datetime as dt
import os
import pickle
import shutil

import numpy as np
import pytest
from helpers import frame, ts

from ledgerline.functions.amounts import lenient_quantity
from ledgerline.functions.config_codec import decode_config
from ledgerline.operators.graph import connected_components
from ledgerline.plans import jobs
from ledgerline.schemas import INPUT_SCHEMAS
from ledgerline.sources.targets import ParquetTable
from ledgerline.streaming import jobs as streams


def _transfer(key, when):
    return {"transaction_hash": key, "log_index": 0, "token_address": "t", "from_address": "a", "to_address": "b",
            "block_hash": "h", "block_number": 1, "block_timestamp": when}


def _run(start, spark, root, table, rows, *args):
    frame(spark, table, rows).write.mode("append").parquet(f"{root}/{table}.parquet")
    start(spark, streams.read_stream(spark, root, table), *args).awaitTermination()


def test_late_transfers_stay_and_repeats_go_over_restarts(spark, scratch):
    new, old = ts("2024-06-01 00:00:00"), ts("2024-03-01 00:00:00")
    sink = (f"{scratch}/table", f"{scratch}/checkpoint")
    for rows in ([_transfer("x", new)], [_transfer("y", old), _transfer("x", new)], [_transfer("y", old), _transfer("z", old)]):
        _run(streams.dedup_token_transfers, spark, scratch, "token_transfers", rows, *sink)
    got = streams.read_batches(spark, sink[0], INPUT_SCHEMAS["token_transfers"])
    assert sorted(r.transaction_hash for r in got.collect()) == ["x", "y", "z"]


def test_a_run_seen_running_is_notified_once_it_succeeds(spark, scratch):
    settings = frame(spark, "notify_context", [{"dag_id": "d", "kind": "success", "is_email_active": True, "email": ["a@example.com"], "support_analyst": "s"}])
    run = {"id": 1, "dag_id": "d", "run_id": "manual__1", "run_type": "manual", "external_trigger": True,
           "execution_date": ts("2024-03-01 00:00:00"), "updated_at": ts("2024-03-01 00:00:00")}
    for state in ("running", "success", "success"):
        _run(streams.notifications, spark, scratch, "dag_run", [run | {"state": state}], settings, f"{scratch}/table", f"{scratch}/checkpoint")
    got = streams.read_batches(spark, f"{scratch}/table", streams.NOTIFICATION).collect()
    assert [(r.id, r.kind) for r in got] == [(1, "success")]


def test_a_contract_published_while_the_ledger_runs_classifies_the_next_batch(spark, scratch):
    when = ts("2024-03-01 00:00:00")
    nft = {"address": "t", "is_erc721": True, "block_timestamp": when}
    lookup, sink = f"{scratch}/contracts", f"{scratch}/table"
    for table in ("transactions", "traces", "blocks"):
        frame(spark, table, []).write.parquet(f"{scratch}/{table}.parquet")
    frame(spark, "token_transfers", [_transfer("x", when) | {"value": "7"}]).write.parquet(f"{scratch}/token_transfers.parquet")
    streams.publish_contract_kinds(spark, frame(spark, "contracts", []), lookup)
    sources = {n: streams.read_stream(spark, scratch, n) for n in ("token_transfers", "transactions", "traces", "blocks")}
    query = streams.ledger(spark, sources, lookup, sink, f"{scratch}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        first = {r.txn_hash: r.id for r in streams.read_ledger(spark, sink).collect()}
        streams.publish_contract_kinds(spark, frame(spark, "contracts", [nft]), lookup)
        frame(spark, "token_transfers", [_transfer("y", when) | {"value": "7"}]).write.mode("append").parquet(f"{scratch}/token_transfers.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.txn_hash: r for r in streams.read_ledger(spark, sink).collect()}
    assert {k: (r.transfer_type, r.token_id) for k, r in got.items()} == {"x": (10, "0"), "y": (200, "7")}
    assert first == {"x": got["x"].id}


def test_hourly_counts_are_the_same_after_merging_and_a_replay(spark, scratch):
    partials = f"{scratch}/partials"
    hours = [ts("2024-03-01 00:10:00"), ts("2024-03-01 00:50:00"), ts("2024-03-01 01:00:00")]
    for i, when in enumerate(hours):
        _run(lambda *a: streams.hourly_transfer_counts(*a, compact_every=2), spark, scratch, "token_transfers", [_transfer(str(i), when)],
             partials, f"{scratch}/checkpoint")
    want = [(hours[0].replace(minute=0), 2, 1), (hours[2], 1, 1)]
    read = lambda: sorted((r.hour_start.astimezone(dt.timezone.utc), r.n_rows, r.n_tokens) for r in streams.read_hourly_counts(spark, partials).collect())
    assert os.listdir(f"{partials}/merged") == ["through=1"] and read() == want
    replayed = spark.read.parquet(f"{partials}/batches/batch=1").collect()
    spark.createDataFrame(replayed, "hour_start timestamp, token_address string, n_rows long").write.mode("overwrite").parquet(f"{partials}/batches/batch=1")
    assert read() == want
    streams.compact_hourly_counts(spark, partials)
    assert read() == want


def test_long_randomly_named_chain_is_one_component(spark):
    names = [f"{n:05d}" for n in np.random.default_rng(5).permutation(3000)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    assert {tuple(r) for r in connected_components(edges).select("component", "size").distinct().collect()} == {("00000", 3000)}


def test_copy_opens_only_the_tables_it_names(spark, data_dir, scratch):
    source = f"{scratch}/tables"
    os.makedirs(source)
    shutil.copy(os.path.join(data_dir, "sf0.001", "balances.parquet"), source)
    report = jobs.profile_copy(spark, source, [("SELECT address FROM {balances} WHERE eth_balance >= :least", "rich")],
                               lambda name: ParquetTable(spark, f"{scratch}/{name}"), args={"least": 0})
    copied = spark.read.parquet(f"{scratch}/rich")
    assert copied.columns == ["address"] and report.first().rows_copied == copied.count() > 0


def test_numbers_and_configs_are_read_strictly(spark):
    values = spark.createDataFrame([("1500",), ("1500\n",), (" 15 ",)], "v string")
    assert [r[0] for r in values.select(lenient_quantity("v")).collect()] == [0.0015, None, 0.000015]
    config = pickle.dumps({"root_dag_id": "r", "x": [float("nan"), float("inf"), 1.5]})  # made up for the test
    assert decode_config(config) == '{"root_dag_id": "r", "x": [null, null, 1.5]}'


def test_first_export_of_a_day_without_runs_reads_back_empty(spark, data_dir, scratch):
    assert jobs.export_run_history(spark, os.path.join(data_dir, "sf0.001"), scratch, dt.date(1999, 1, 1), None) == 0
    assert jobs.read_run_history(spark, scratch).count() == 0
