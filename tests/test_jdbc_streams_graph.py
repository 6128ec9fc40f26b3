"""JDBC round trips on embedded Derby, streams against their batch results,
graph jobs against brute force, and every job on the odd tables."""

import os
import random
import uuid
from collections import deque

import pytest
from pyspark.sql import functions as F

from helpers import bag
from ledgerline import entrypoints as E
from ledgerline.functions.windows import in_day, in_days
from ledgerline.operators import enrich, graph, ledger
from ledgerline.schemas import ENRICHED, INPUT_SCHEMAS
from ledgerline.sources.tables import Tables
from ledgerline.sources.targets import JdbcTable


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_jdbc_window_replace_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    url = _derby()
    target = JdbcTable(spark, url, "SERVING", ENRICHED, day_column="txn_ts")
    before = enrich.enrich(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", "2024-03-01", "2024-03-07"))
    target.write(before)
    fresh = enrich.enrich(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", "2024-03-04", "2024-03-05"),
                          "inner")
    target.replace_days(fresh, ["2024-03-04", "2024-03-05"])
    target.replace_days(fresh, ["2024-03-04", "2024-03-05"])
    outside = before.where(~in_days("txn_ts", "2024-03-04", "2024-03-05"))
    assert bag(target.read().collect()) == bag(outside.unionByName(fresh).collect())


def test_streaming_ledger_equals_batch_ledger(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    streamed = E.ledger_stream(spark, root).drop("id")
    t = Tables(spark, root)
    batch = ledger.ledger_legs(t.token_transfers, t.contracts, t.transactions, t.traces, t.blocks,
                               lambda c: F.col(c).isNotNull())
    assert bag(streamed.collect()) == bag(batch.collect())


def test_stream_dedup_and_hourly_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    tt = Tables(spark, root).token_transfers
    dedup = E.token_transfers_stream_dedup(spark, root)
    assert dedup.count() == tt.select("transaction_hash", "log_index").distinct().count()
    assert dedup.groupBy("transaction_hash", "log_index").count().where("count > 1").count() == 0
    hourly = E.hourly_transfer_counts_stream(spark, root)
    want = tt.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("block_timestamp") / 3600) * 3600).alias("h")).agg(
        F.count(F.lit(1)), F.countDistinct("token_address"))
    assert bag(hourly.collect()) == bag(want.collect())


def _components_brute(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        comp, queue = [], deque([start])
        seen.add(start)
        while queue:
            n = queue.popleft()
            comp.append(n)
            for m in adj[n] - seen:
                seen.add(m)
                queue.append(m)
        for n in comp:
            out[n] = (min(comp), len(comp))
    return out


def test_components_and_reach_match_brute_force(spark):
    # A made-up graph: a long path, a star, a self-loop and an isolated pair.
    edges = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(12)] + [("hub", f"s{i}") for i in range(5)]
    edges += [("z", "z"), ("q", "r"), ("s3", "p05")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.address: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == _components_brute(edges)
    seeds = spark.createDataFrame([("hub",)], "address string")
    reach = {r.address: r.hops for r in graph.hop_reach(df, seeds, 3).collect()}
    assert reach == {**{f"s{i}": 1 for i in range(5)}, "p05": 2, "p06": 3}


def test_components_on_random_graph_match_brute_force(spark):
    # Made-up sparse graph over shuffled names, so smallest labels start far
    # from most nodes and several rounds are needed before no label changes.
    rng = random.Random(7)
    names = [f"n{i:03d}" for i in range(300)]
    rng.shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(0, 299) if rng.random() < 0.9]
    edges += [(rng.choice(names), rng.choice(names)) for _ in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.address: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == _components_brute(edges)


@pytest.mark.parametrize("name", [n for n in E.__all__ if n not in ("erc721_classifier",)])
def test_every_job_runs_on_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    df = getattr(E, name)(spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_day_window_keeps_late_and_repeated_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    tt = Tables(spark, root).token_transfers
    got = E.day_window(spark, root)
    assert got.count() == tt.where(in_days("block_timestamp", "2024-03-01", "2024-03-02")).count()
    assert got.where(~in_day("block_timestamp", "2024-03-01") & ~in_day("block_timestamp", "2024-03-02")).count() == 0


def test_jdbc_ledger_day_replace_on_epoch_seconds(spark, data_dir):
    from ledgerline.plans import jobs
    from ledgerline.schemas import LEDGER

    root = os.path.join(data_dir, "sf0.01")
    target = JdbcTable(spark, _derby(), "ALL_TRANSFERS", LEDGER, day_column="txn_ts")
    jobs.append_ledger(spark, root, target, "2024-03-04")
    jobs.append_ledger(spark, root, target, "2024-03-05")
    jobs.replace_ledger_day(spark, root, target, "2024-03-05")
    jobs.replace_ledger_day(spark, root, target, "2024-03-05")
    got = target.read()
    want = jobs.ledger_legs_for_days(spark, root, "2024-03-04", "2024-03-05")
    assert bag(got.drop("id").collect()) == bag(want.collect())
    assert got.select("id").distinct().count() == got.count()


def test_profile_copy_counts_rows_written(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.target_table: r.rows_copied for r in E.profile_copy(spark, root).collect()}
    t = Tables(spark, root)
    from ledgerline.plans import jobs

    assert got["balances"] == t.balances.count()
    assert got["all_transfers"] == jobs.ledger_legs_for_days(spark, root, E.DAY, E.DAY).count()


def test_failed_profile_is_named(spark, data_dir):
    from ledgerline.plans import jobs
    from ledgerline.sources.targets import ParquetTable
    from ledgerline.session import work_dir

    root = os.path.join(data_dir, "sf0.01")
    with pytest.raises(jobs.ProfileFailed, match="broken"):
        jobs.profile_copy(spark, root, [("SELECT no_such_column FROM {balances}", "broken")],
                          lambda name: ParquetTable(spark, work_dir(spark, name), INPUT_SCHEMAS["balances"]))


def test_block_parent_check_flags_a_broken_link(spark):
    from helpers import frame
    from ledgerline.operators import quality

    # Made-up chain: block 3 names a wrong parent, block 5's parent is absent.
    blocks = frame(spark, "blocks", [
        {"number": 1, "hash": "h1", "parent_hash": "h0"},
        {"number": 2, "hash": "h2", "parent_hash": "h1"},
        {"number": 3, "hash": "h3", "parent_hash": "bad"},
        {"number": 5, "hash": "h5", "parent_hash": "h4"},
    ])
    got = [tuple(r) for r in quality.block_parent_check(blocks).collect()]
    assert got == [(3, "h3", "bad", "h2")]


def test_jdbc_modes_and_duplicate_free_staging(spark, data_dir):
    from helpers import frame

    url = _derby()
    target = JdbcTable(spark, url, "BALANCES", INPUT_SCHEMAS["balances"])
    df = frame(spark, "balances", [{"address": "0x1", "eth_balance": 0}, {"address": "0x2", "eth_balance": 10**30}])
    target.write(df)
    target.write(df)
    assert target.read().count() == 4
    target.write(df, "replace")
    assert bag(target.read().collect()) == bag(df.collect())
    with pytest.raises(ValueError, match="exists"):
        target.write(df, "fail")
    assert target.read().count() == 2


def test_jdbc_window_refresh_creates_a_missing_target(spark, data_dir):
    from ledgerline.plans import jobs

    root = os.path.join(data_dir, "sf0.01")
    target = JdbcTable(spark, _derby(), "NEW_SERVING", ENRICHED, day_column="txn_ts")
    jobs.window_refresh(spark, root, target, *E.WINDOW)
    t = Tables(spark, root)
    want = enrich.enrich(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", *E.WINDOW), "inner")
    assert bag(target.read().collect()) == bag(want.collect())
