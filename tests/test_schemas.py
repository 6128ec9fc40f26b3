"""Output schemas of the main jobs match the declared ones, column by column."""

import os

import pytest

from ledgerline import entrypoints as E
from ledgerline.schemas import ENRICHED, INPUT_SCHEMAS, LEDGER, RUN_HISTORY


def _shape(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


EXPECTED = {
    **{name: ENRICHED for name in ("enrich_left", "enrich_inner", "enrich_since", "staged_load", "backfill_load",
                                   "window_refresh", "csv_export", "csv_reexport", "csv_bulk_load")},
    **{name: LEDGER for name in ("transfers_token", "transfers_external", "transfers_internal",
                                 "transfers_withdrawal", "all_transfers", "ledger_day_replace", "ledger_stream",
                                 "withdrawals_stream")},
    "run_history": RUN_HISTORY,
    "day_window": INPUT_SCHEMAS["token_transfers"],
    "token_transfers_stream_dedup": INPUT_SCHEMAS["token_transfers"],
    "csv_roundtrip": INPUT_SCHEMAS["tokens"],
    "balances_snapshot": INPUT_SCHEMAS["balances"],
    "scan_query": INPUT_SCHEMAS["transactions"],
    "runs_for_day": INPUT_SCHEMAS["dag_run"],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, data_dir, name):
    df = getattr(E, name)(spark, os.path.join(data_dir, "sf0.001"))
    assert _shape(df.schema) == _shape(EXPECTED[name])


def test_partitioned_history_adds_the_day(spark, data_dir):
    df = E.run_history_backfill(spark, os.path.join(data_dir, "sf0.001"))
    assert _shape(df.schema) == _shape(RUN_HISTORY) + [("ds", "date")]
