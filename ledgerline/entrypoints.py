"""Ready-to-run jobs over a table root, with example parameters as defaults.

Every function takes ``(spark, root)``, where ``root`` is a folder holding the
input tables as ``<name>.parquet``, and returns a DataFrame: the report
itself, or for jobs that write, the target read back after the write.
Targets and staging folders are created fresh under the session's
``spark.checkpoint.dir``.  The defaults are example parameters: a window
of 2024-03-04 to 2024-03-05, the day 2024-03-05, a backfill from 2024-03-10,
and the span 2024-03-01 to 2024-03-14 for daily reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.amounts import lenient_quantity
from ledgerline.functions.windows import in_day, in_days, since
from ledgerline.operators import analytics, classifier, enrich, graph, ledger, notifications, quality, runs, tokens
from ledgerline.plans import jobs
from ledgerline.schemas import ENRICHED, INPUT_SCHEMAS, LEDGER
from ledgerline.session import use_utc, work_dir
from ledgerline.sources import staging
from ledgerline.sources.split_csv import read_split_csv
from ledgerline.sources.tables import Tables
from ledgerline.sources.targets import ParquetTable
from ledgerline.streaming import jobs as streams

log = logging.getLogger("ledgerline")

WINDOW = ("2024-03-04", "2024-03-05")
DAY = "2024-03-05"
SINCE = "2024-03-10"
SPAN = ("2024-03-01", "2024-03-14")
PROJECT_ID = "proj-test"


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


# ---------------------------------------------------------------- enrichment


def enrich_left(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of the window with every contract and token of their block; blocks without a
    token keep NULL token_id."""
    t = _tables(spark, root)
    return enrich.enrich(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", *WINDOW), "left")


def enrich_inner(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of the window with the contracts and tokens of their block; only blocks that created both."""
    t = _tables(spark, root)
    return enrich.enrich(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", *WINDOW), "inner")


def enrich_since(spark: SparkSession, root: str) -> DataFrame:
    """Backfill enrichment: every transaction from the start day on, left token join, no upper bound."""
    t = _tables(spark, root)
    return enrich.enrich(t.transactions, t.contracts, t.tokens, since("block_timestamp", SINCE), "left")


def day_window(spark: SparkSession, root: str) -> DataFrame:
    """Token transfers of a closed two-day window by block time, repeats and late-stored rows included."""
    t = _tables(spark, root)
    return t.token_transfers.where(in_days("block_timestamp", "2024-03-01", "2024-03-02"))


def enrich_fanout_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Per block of the window: side counts and the rows each join variant produces (the block-join fan-out)."""
    t = _tables(spark, root)
    return enrich.fanout_by_block(t.transactions, t.contracts, t.tokens, in_days("block_timestamp", *WINDOW))


def enrich_dropped_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Window transactions the enrichment drops because their block created no contract."""
    t = _tables(spark, root)
    return enrich.dropped_transactions(t.transactions, t.contracts, in_days("block_timestamp", *WINDOW))


def enrich_overcount_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: enriched rows and summed quantity against the true value of the covered transactions."""
    t = _tables(spark, root)
    return enrich.overcount_report(t.transactions, t.contracts, t.tokens, *SPAN)


def enriched_contract_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per contract over all time: rows, transactions and summed quantity of the enriched table."""
    t = _tables(spark, root)
    return enrich.contract_totals(t.transactions, t.contracts, t.tokens)


# ---------------------------------------------------------------- ledger


def _with_random_ids(df: DataFrame) -> DataFrame:
    return ledger.with_ids(df)


def transfers_token(spark: SparkSession, root: str) -> DataFrame:
    """Token leg of the day's ledger: ERC-20 and ERC-721 transfers with type, token id and scaled quantity."""
    t = _tables(spark, root)
    return _with_random_ids(ledger.token_leg(t.token_transfers, t.contracts, in_day("block_timestamp", DAY)))


def transfers_external(spark: SparkSession, root: str) -> DataFrame:
    """External leg: the day's value-carrying transactions, scaled by one million."""
    t = _tables(spark, root)
    return _with_random_ids(ledger.external_leg(t.transactions, in_day("block_timestamp", DAY)))


def transfers_internal(spark: SparkSession, root: str) -> DataFrame:
    """Internal leg: the day's value-carrying traces, without delegate calls or missing endpoints."""
    t = _tables(spark, root)
    return _with_random_ids(ledger.internal_leg(t.traces, in_day("block_timestamp", DAY)))


def transfers_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Withdrawal leg: one row per validator withdrawal in the day's blocks."""
    t = _tables(spark, root)
    return _with_random_ids(ledger.withdrawal_leg(t.blocks, in_day("timestamp", DAY)))


def _ledger_target(spark: SparkSession) -> ParquetTable:
    return ParquetTable(spark, work_dir(spark, "all_transfers"), LEDGER, day_column="txn_ts")


def all_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Append one day's ledger to a fresh all_transfers table and read it back."""
    target = _ledger_target(spark)
    jobs.append_ledger(spark, root, target, DAY)
    return target.read()


def transfer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Counts of ledger rows, distinct ids and well-formed version-4 UUIDs, read back from the written table."""
    target = _ledger_target(spark)
    jobs.append_ledger(spark, root, target, DAY)
    uuid4 = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    return target.read().agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_distinct_ids"),
        F.count_if(F.col("id").rlike(uuid4)).alias("n_wellformed"),
    )


def ledger_leg_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and unreadable amounts per transfer type of the day's ledger, to reconcile the union with its legs."""
    return analytics.ledger_leg_counts(jobs.ledger_legs_for_days(spark, root, DAY, DAY))


def ledger_day_replace(spark: SparkSession, root: str) -> DataFrame:
    """Load a neighbouring day, then replace the day twice; the day's rows appear once."""
    target = _ledger_target(spark)
    jobs.append_ledger(spark, root, target, "2024-03-04")
    jobs.replace_ledger_day(spark, root, target, DAY)
    jobs.replace_ledger_day(spark, root, target, DAY)
    return target.read()


def safe_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw token amount with its row count and lenient scaled quantity (or NULL)."""
    t = _tables(spark, root)
    return t.token_transfers.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "value", "n_rows", lenient_quantity("value").alias("quantity")
    )


def token_value_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the day's unreadable fungible amounts to a side table and read it back."""
    t = _tables(spark, root)
    rows = ledger.transfers_by_kind(t.token_transfers, t.contracts, in_day("block_timestamp", DAY))
    bad = rows.where(~F.col("_is_erc721") & lenient_quantity("value").isNull()).select(
        "transaction_hash", "log_index", "token_address", "value"
    )
    side = work_dir(spark, "token_value_quarantine")
    bad.write.parquet(side)
    return spark.read.parquet(side)


def daily_ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and transfer type over the span: rows, summed quantity and unreadable amounts."""
    return analytics.daily_ledger_totals(jobs.ledger_legs_for_days(spark, root, *SPAN))


def address_net_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per address: native value sent, received and net in the day's external, internal and withdrawal legs."""
    t = _tables(spark, root)
    native = (
        ledger.external_leg(t.transactions, in_day("block_timestamp", DAY))
        .unionByName(ledger.internal_leg(t.traces, in_day("block_timestamp", DAY)))
        .unionByName(ledger.withdrawal_leg(t.blocks, in_day("timestamp", DAY)))
    )
    return analytics.address_net_flows(native)


def _token_rows(spark: SparkSession, root: str, from_date, to_date) -> DataFrame:
    t = _tables(spark, root)
    return ledger.token_leg(t.token_transfers, t.contracts, in_days("block_timestamp", from_date, to_date))


def token_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and fungible token: transfers, summed quantity, distinct senders and receivers."""
    return analytics.token_daily_volume(_token_rows(spark, root, *SPAN))


def token_net_positions(spark: SparkSession, root: str) -> DataFrame:
    """Net fungible positions per (token, address) over every stored transfer."""
    t = _tables(spark, root)
    return analytics.token_net_positions(ledger.token_leg(t.token_transfers, t.contracts, F.lit(True)))


def nft_mints_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and collection: ERC-721 mints (transfers from the zero address) and distinct receivers."""
    return analytics.nft_mints_daily(_token_rows(spark, root, *SPAN))


def withdrawal_totals_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Validator withdrawals per receiving address over all blocks, summed exactly."""
    return analytics.withdrawal_totals_by_address(_tables(spark, root).blocks)


def top_tokens_by_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 token addresses with the most transfers, ranked, with their share of all rows."""
    return analytics.top_tokens_by_transfers(_tables(spark, root).token_transfers)


def approx_daily_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: approximate distinct token senders and receivers (HyperLogLog++), exact rows."""
    return analytics.approx_daily_distinct_senders(_tables(spark, root).token_transfers)


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per transfer type of the day's ledger: approximate median, 90th and 99th percentile of quantity."""
    return analytics.approx_quantity_quantiles(jobs.ledger_legs_for_days(spark, root, DAY, DAY))


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token addresses holding at least 1% of all transfer rows, with their counts."""
    return analytics.heavy_hitter_tokens(_tables(spark, root).token_transfers)


def approx_distinct_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Tokens with at least 1,000 transfers: exact rows and approximate distinct receivers."""
    return analytics.approx_distinct_counterparties(_tables(spark, root).token_transfers)


def transfer_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the day's native-transfer graph: smallest address and size per component."""
    t = _tables(spark, root)
    native = ledger.external_leg(t.transactions, in_day("block_timestamp", DAY)).unionByName(
        ledger.internal_leg(t.traces, in_day("block_timestamp", DAY))
    )
    return graph.connected_components(native, "from_address", "to_address")


def address_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    """Addresses reachable from the day's busiest token sender within three directed hops."""
    t = _tables(spark, root)
    edges = t.token_transfers.where(in_day("block_timestamp", DAY)).select("from_address", "to_address")
    seed = graph.busiest_sender(edges, "from_address")
    return graph.hop_reach(edges, seed, 3, "from_address", "to_address")


def nft_owners(spark: SparkSession, root: str) -> DataFrame:
    """The present owner of every NFT, from the full history of token transfers."""
    t = _tables(spark, root)
    return tokens.nft_owners(t.token_transfers, t.contracts)


def token_transfer_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every token transfer with its token's symbol and name and the amount in that token's units."""
    t = _tables(spark, root)
    return tokens.transfer_amounts(t.token_transfers, t.tokens, t.contracts)


def token_supply_check(spark: SparkSession, root: str) -> DataFrame:
    """Each fungible token's declared supply against the exact amounts minted and burned."""
    t = _tables(spark, root)
    return tokens.supply_check(t.tokens, t.token_transfers, t.contracts)


def erc721_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ERC-721 flags for contracts whose flag is missing.  Agreement on
    held-out labels is saved beside the model and logged."""
    t = _tables(spark, root)
    model = classifier.train(t.contracts)
    log.info("erc721 classifier: held-out agreement %.3f on %d rows", model.heldout_agreement, model.heldout_rows)
    return classifier.label_missing(t.contracts, model)


# ---------------------------------------------------------------- quality


def token_transfer_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Token-transfer logs stored more than once, by (transaction hash, log index)."""
    return quality.token_transfer_duplicates(_tables(spark, root).token_transfers)


def trace_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Traces stored more than once, by (transaction hash, call path)."""
    return quality.trace_duplicates(_tables(spark, root).traces)


def contract_redeploys(spark: SparkSession, root: str) -> DataFrame:
    """Contract addresses deployed at more than one block."""
    return quality.contract_redeploys(_tables(spark, root).contracts)


def token_symbol_audit(spark: SparkSession, root: str) -> DataFrame:
    """Token rows per symbol category that needs care when staged or displayed."""
    return quality.token_symbol_audit(_tables(spark, root).tokens)


def orphan_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Token addresses of transfers matching no contract, and whether only case differs."""
    t = _tables(spark, root)
    return quality.orphan_token_transfers(t.token_transfers, t.contracts)


def block_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Per chain table: rows, rows whose block is missing, rows whose block hash or time differs."""
    t = _tables(spark, root)
    return quality.block_reference_check(
        t.blocks,
        {"transactions": t.transactions, "token_transfers": t.token_transfers, "traces": t.traces,
         "contracts": t.contracts, "tokens": t.tokens},
    )


def block_parent_check(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose parent hash differs from the stored hash of the previous block."""
    return quality.block_parent_check(_tables(spark, root).blocks)


def run_state_check(spark: SparkSession, root: str) -> DataFrame:
    """Run records whose state and times disagree, one row per (run, problem)."""
    return quality.run_state_check(_tables(spark, root).dag_run)


def input_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every documented non-NULL column, reading each table with its declared schema."""
    use_utc(spark)
    return quality.input_schema_validation(spark, root)


# ---------------------------------------------------------------- staging and loads


def _enriched_target(spark: SparkSession, label: str, gather_days: bool = False) -> ParquetTable:
    return ParquetTable(spark, work_dir(spark, label), ENRICHED, day_column="txn_ts", gather_days=gather_days)


def staged_load(spark: SparkSession, root: str) -> DataFrame:
    """Enrich the default (all-time) window, stage it as CSV shards, load every clean
    shard into a fresh target and read the target back."""
    target = _enriched_target(spark, "staged_load", gather_days=True)
    jobs.staged_load(spark, root, work_dir(spark, "stage"), target, "ethereum_transfer_tab")
    return target.read()


def backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill from the start day: enrich, stage to its own folder, load, read back."""
    target = _enriched_target(spark, "backfill_load", gather_days=True)
    jobs.backfill_load(spark, root, work_dir(spark, "stage"), target, "ethereum_transfer_tab", SINCE)
    return target.read()


def window_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the window twice on a fresh target; the second run changes nothing."""
    target = _enriched_target(spark, "window_refresh")
    jobs.window_refresh(spark, root, target, *WINDOW)
    jobs.window_refresh(spark, root, target, *WINDOW)
    return target.read()


def _export(spark: SparkSession, root: str, stage_root: str) -> str:
    folder = f"{stage_root}/{staging.window_folder('ethereum_transfer_tab', *WINDOW)}"
    staging.export_csv(enrich_left(spark, root), folder)
    return folder


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the window's enrichment as headerless CSV shards and read the folder back by position."""
    folder = _export(spark, root, work_dir(spark, "stage"))
    return staging.read_csv(spark, folder, ENRICHED)


def csv_reexport(spark: SparkSession, root: str) -> DataFrame:
    """Export the window twice; the folder holds one copy, other folders are untouched."""
    stage_root = work_dir(spark, "stage")
    _export(spark, root, stage_root)
    folder = _export(spark, root, stage_root)
    return staging.read_csv(spark, folder, ENRICHED)


def csv_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every shard of the window's staging folder into a fresh target by position."""
    folder = _export(spark, root, work_dir(spark, "stage"))
    target = _enriched_target(spark, "csv_bulk_load")
    target.write(staging.read_csv(spark, folder, ENRICHED), "append")
    return target.read()


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the tokens table through the staging CSV format."""
    t = _tables(spark, root)
    folder = work_dir(spark, "tokens_csv")
    staging.export_csv(t.tokens, folder)
    return staging.read_csv(spark, folder, INPUT_SCHEMAS["tokens"])


def csv_split_read(spark: SparkSession, root: str) -> DataFrame:
    """Stage the transactions as CSV and read the shards in byte ranges, several tasks to a shard."""
    folder = work_dir(spark, "transactions_csv")
    staging.export_csv(_tables(spark, root).transactions, folder)
    return read_split_csv(spark, folder, INPUT_SCHEMAS["transactions"])


def balances_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Append the whole balances table, unchanged, to a fresh serving table."""
    target = ParquetTable(spark, work_dir(spark, "balances"), INPUT_SCHEMAS["balances"])
    jobs.balances_snapshot(spark, root, target)
    return target.read()


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append all balances twice into an empty target."""
    target = ParquetTable(spark, work_dir(spark, "balances"), INPUT_SCHEMAS["balances"])
    jobs.balances_snapshot(spark, root, target, "append")
    jobs.balances_snapshot(spark, root, target, "append")
    return target.read()


def profile_copy(spark: SparkSession, root: str) -> DataFrame:
    """Run the balances and one-day ledger copy profiles; rows written per target."""
    targets_root = work_dir(spark, "profile_copy")
    profiles = [
        ("SELECT * FROM {balances}", "balances"),
        (lambda: jobs.ledger_for_days(spark, root, DAY, DAY), "all_transfers"),
    ]
    return jobs.profile_copy(spark, root, profiles, lambda name: ParquetTable(spark, f"{targets_root}/{name}"))


def scan_query(spark: SparkSession, root: str) -> DataFrame:
    """A named-parameter query over the transactions table."""
    return jobs.run_query(
        spark, root, "SELECT * FROM {transactions} WHERE block_number BETWEEN :lo AND :hi", {"lo": 19_340_000, "hi": 19_345_000}
    )


# ---------------------------------------------------------------- run history


def runs_for_day(spark: SparkSession, root: str) -> DataFrame:
    """Runs that finished on the day, half-open on end time."""
    return runs.runs_for_day(_tables(spark, root).dag_run, DAY)


def tags_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Each job's tags, sorted by code point and comma-joined."""
    return runs.tags_per_job(_tables(spark, root).dag_tag)


def decode_conf(spark: SparkSession, root: str) -> DataFrame:
    """Each run's pickled config decoded to JSON text by the restricted decoder."""
    return runs.decode_conf(_tables(spark, root).dag_run)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Export the day's finished runs into a fresh run-history table and read it back."""
    target = work_dir(spark, "run_history")
    jobs.export_run_history(spark, root, target, DAY, PROJECT_ID)
    return jobs.read_run_history(spark, target).drop("ds")


def run_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Export every day of a range in one job into day partitions and read them back."""
    target = work_dir(spark, "run_history")
    jobs.export_run_history_range(spark, root, target, "2024-03-01", "2024-03-16", PROJECT_ID)
    return jobs.read_run_history(spark, target)


def jsonl_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the day's run history as JSON lines; one row per line with its run id."""
    t = _tables(spark, root)
    folder = work_dir(spark, "run_history_jsonl")
    jobs.jsonl_export(runs.run_history(t.dag_run, t.dag_tag, DAY, PROJECT_ID), folder)
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("line"))


def run_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per run: link, trigger type, trigger time in UTC and Hong Kong time, root job id."""
    return notifications.run_fields(_tables(spark, root).dag_run)


def notification_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Per run and triggered alert kind: subject, recipients, cc and whether it is sent."""
    t = _tables(spark, root)
    return notifications.notification_subjects(t.dag_run, t.notify_context)


def notification_html_body(spark: SparkSession, root: str) -> DataFrame:
    """Per run and triggered alert kind: the rendered, escaped HTML body."""
    t = _tables(spark, root)
    return notifications.notification_html_body(t.dag_run, t.notify_context, t.run_alert)


def run_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Write the notification table and read it back."""
    t = _tables(spark, root)
    target = work_dir(spark, "run_notifications")
    notifications.run_notifications(t.dag_run, t.notify_context, t.run_alert).write.parquet(target)
    return spark.read.parquet(target)


def run_state_daily(spark: SparkSession, root: str) -> DataFrame:
    """Finished runs per UTC day, job and final state."""
    return analytics.run_state_daily(_tables(spark, root).dag_run)


def run_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per job: finished runs, mean and maximum run time, failures."""
    return analytics.run_duration_stats(_tables(spark, root).dag_run)


def failed_runs_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: runs of the jobs carrying it and the failed ones."""
    t = _tables(spark, root)
    return analytics.failed_runs_by_tag(t.dag_run, t.dag_tag)


# ---------------------------------------------------------------- streaming


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming ledger over the tables as streams and read the committed ledger."""
    t = _tables(spark, root)
    base = work_dir(spark, "ledger_stream")
    sources = {n: streams.read_stream(spark, root, n) for n in ("token_transfers", "transactions", "traces", "blocks")}
    streams.publish_contract_kinds(spark, t.contracts, f"{base}/contracts")
    _await(streams.ledger(spark, sources, f"{base}/contracts", f"{base}/table", f"{base}/checkpoint"))
    return streams.read_ledger(spark, f"{base}/table")


def withdrawals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming withdrawal leg and read its committed rows."""
    use_utc(spark)
    base = work_dir(spark, "withdrawals_stream")
    blocks = streams.read_stream(spark, root, "blocks")
    _await(streams.withdrawals(spark, blocks, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.schema(LEDGER).parquet(f"{base}/table")


def token_transfers_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicate the token-transfer stream by natural key and read the result."""
    use_utc(spark)
    base = work_dir(spark, "token_transfers_dedup")
    _await(streams.dedup_token_transfers(
        spark, streams.read_stream(spark, root, "token_transfers"), f"{base}/table", f"{base}/checkpoint"
    ))
    return streams.read_batches(spark, f"{base}/table", INPUT_SCHEMAS["token_transfers"])


def hourly_transfer_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Count token transfers per UTC hour from the stream, late rows included."""
    use_utc(spark)
    base = work_dir(spark, "hourly_transfer_counts")
    _await(streams.hourly_transfer_counts(
        spark, streams.read_stream(spark, root, "token_transfers"), f"{base}/partials", f"{base}/checkpoint"
    ))
    return streams.read_hourly_counts(spark, f"{base}/partials")


def run_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep run history current from the run stream, each finished run in its end day."""
    t = _tables(spark, root)
    base = work_dir(spark, "run_history_stream")
    _await(streams.run_history(
        spark, streams.read_stream(spark, root, "dag_run"), t.dag_tag, PROJECT_ID, f"{base}/table", f"{base}/checkpoint"
    ))
    return jobs.read_run_history(spark, f"{base}/table")


def notifications_stream(spark: SparkSession, root: str) -> DataFrame:
    """Notification subjects and recipients produced from the run stream."""
    t = _tables(spark, root)
    base = work_dir(spark, "notifications_stream")
    _await(streams.notifications(
        spark, streams.read_stream(spark, root, "dag_run"), t.notify_context, f"{base}/table", f"{base}/checkpoint"
    ))
    return streams.read_batches(spark, f"{base}/table", streams.NOTIFICATION)


__all__ = [name for name, value in list(globals().items()) if callable(value) and not name.startswith("_")
           and getattr(value, "__module__", None) == __name__]


