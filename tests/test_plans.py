"""Plan properties: pushed day windows, no cartesian products, Python only in the
config decoder."""

import os

import pytest

from ledgerline import entrypoints as E

# Jobs whose plans decode run configs in Python (the one Arrow-batched UDF).
DECODES_CONFIG = {
    "decode_conf", "run_history", "run_history_backfill", "jsonl_export", "run_fields",
    "notification_subjects", "notification_html_body", "run_notifications", "run_history_stream",
    "notifications_stream",
}

# Jobs that select a day window of a chain table, and the column it is on.
WINDOWED = {
    "enrich_left": "block_timestamp", "enrich_inner": "block_timestamp", "enrich_since": "block_timestamp",
    "day_window": "block_timestamp", "enrich_fanout_by_block": "block_timestamp",
    "enrich_dropped_transactions": "block_timestamp", "transfers_token": "block_timestamp",
    "transfers_external": "block_timestamp", "transfers_internal": "block_timestamp",
    "transfers_withdrawal": "timestamp", "ledger_leg_counts": "block_timestamp",
    "daily_ledger_totals": "block_timestamp", "address_net_flows": "block_timestamp",
    "token_daily_volume": "block_timestamp", "nft_mints_daily": "block_timestamp",
    "runs_for_day": "end_date", "enrich_overcount_report": "block_timestamp",
    "token_net_positions": None,
}

# Windows with a start but no end.
OPEN_ENDED = {"enrich_since"}

@pytest.fixture()
def full_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df) -> str:
    """The formatted physical plan, with scan details such as ``PushedFilters``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _pushed(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith("PushedFilters:")]


@pytest.mark.parametrize("name", sorted(E.__all__))
def test_plan_properties(spark, data_dir, full_plans, name):
    df = getattr(E, name)(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in DECODES_CONFIG:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    if WINDOWED.get(name):
        column = WINDOWED[name]
        upper = name not in OPEN_ENDED
        assert any(f"GreaterThanOrEqual({column}," in p and (f"LessThan({column}," in p or not upper)
                   for p in _pushed(plan))


def test_window_reaches_scans_before_any_join(spark, data_dir, full_plans):
    pushed = _pushed(_plan(E.enrich_left(spark, os.path.join(data_dir, "sf0.01"))))
    assert any("GreaterThanOrEqual(block_timestamp," in p for p in pushed)
    # The contract and token lookups are read over the window's block range only.
    assert sum("GreaterThanOrEqual(block_number," in p and "LessThanOrEqual(block_number," in p
               for p in pushed) >= 2
