"""Reports over the ledger, the token transfers and the run table.

All of them aggregate with Spark's partial (map-side) aggregation, so a hot
key such as the busiest token or the zero address is combined inside each
task before the shuffle; distinct counts are planned as a two-level
aggregation keyed first by (group, value).  Approximate reports use
HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches, merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.windows import epoch_utc_date, utc_date
from ledgerline.operators import ledger as ledger_sql
from ledgerline.operators.ledger import TOKEN_FUNGIBLE, TOKEN_NFT, ZERO_ADDRESS



def daily_ledger_totals(ledger_rows: DataFrame) -> DataFrame:
    """Per (UTC day, transfer type): rows, summed quantity (NULL if all NULL) and
    rows with an unreadable amount."""
    return ledger_rows.groupBy(epoch_utc_date("txn_ts").alias("day"), "transfer_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").alias("total_quantity"),
        F.count_if(F.col("quantity").isNull()).alias("n_null_quantity"),
    )


def ledger_leg_counts(ledger_rows: DataFrame) -> DataFrame:
    """Per transfer type: rows and rows with a NULL quantity."""
    return ledger_rows.groupBy("transfer_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("quantity").isNull()).alias("n_null_quantity"),
    )


def address_net_flows(native_rows: DataFrame) -> DataFrame:
    """Per address: native value sent, received, net, and transfers touching it
    (a self-transfer counts once)."""
    sides = native_rows.select(
        F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("address"),
        "from_address", "to_address", "quantity",
    ).where(F.col("address").isNotNull())
    as_sender = F.col("address") == F.col("from_address")
    as_receiver = F.col("address") == F.col("to_address")
    flows = sides.groupBy("address").agg(
        F.coalesce(F.sum(F.when(as_sender, F.col("quantity"))), F.lit(0.0)).alias("sent"),
        F.coalesce(F.sum(F.when(as_receiver, F.col("quantity"))), F.lit(0.0)).alias("received"),
        F.count(F.lit(1)).alias("n_transfers"),
    )
    net = (F.col("received") - F.col("sent")).alias("net")
    return flows.select("address", "sent", "received", net, "n_transfers")


def top_tokens_by_transfers(token_transfers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` token addresses with the most transfer rows (ties by address), with
    their share of all rows.  The ranking is a distributed top-k over one row per
    token; the total is a scalar subquery over the same counts, whose shuffle
    Spark reuses."""
    counts = token_transfers.groupBy("token_address").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.select(F.sum("n_rows")).scalar()
    top = counts.orderBy(F.col("n_rows").desc(), F.col("token_address").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("token_address").asc()))
    return top.select(
        rank.alias("rank"), "token_address", "n_rows", (F.col("n_rows") / total).alias("share")
    )


def token_net_positions(token_rows: DataFrame) -> DataFrame:
    """Per (token, address): fungible quantity received minus sent, with the rows
    touching it.  Each transfer contributes to its two sides (one side for a
    self-transfer, netting to zero); unreadable amounts count as rows but add
    nothing.  The (token, address) key spreads a hot token over its holders,
    and the sums combine map-side."""
    fungible = token_rows.where(F.col("transfer_type") == TOKEN_FUNGIBLE)
    sides = fungible.select(
        "contract_address", "from_address", "to_address", "quantity",
        F.explode(F.array_distinct(F.array("from_address", "to_address"))).alias("address"),
    ).where(F.col("address").isNotNull())
    amount = F.coalesce(F.col("quantity"), F.lit(0.0))
    received = F.when(F.col("address") == F.col("to_address"), amount).otherwise(F.lit(0.0))
    sent = F.when(F.col("address") == F.col("from_address"), amount).otherwise(F.lit(0.0))
    signed = received - sent
    return sides.groupBy("contract_address", "address").agg(
        F.sum(signed).alias("net_quantity"), F.count(F.lit(1)).alias("n_transfers")
    )


def token_daily_volume(token_rows: DataFrame) -> DataFrame:
    """Fungible token volume per (UTC day, token)."""
    return (
        token_rows.where(F.col("transfer_type") == TOKEN_FUNGIBLE)
        .groupBy(epoch_utc_date("txn_ts").alias("day"), "contract_address")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("quantity").alias("total_quantity"),
            F.countDistinct("from_address").alias("n_senders"),
            F.countDistinct("to_address").alias("n_receivers"),
        )
    )


def nft_mints_daily(token_rows: DataFrame) -> DataFrame:
    """ERC-721 mints (transfers from the zero address) per (UTC day, collection)."""
    return (
        token_rows.where((F.col("transfer_type") == TOKEN_NFT) & (F.col("from_address") == ZERO_ADDRESS))
        .groupBy(epoch_utc_date("txn_ts").alias("day"), "contract_address")
        .agg(F.count(F.lit(1)).alias("n_mints"), F.countDistinct("to_address").alias("n_receivers"))
    )


def withdrawal_totals_by_address(blocks: DataFrame) -> DataFrame:
    """Validator withdrawals per receiving address over all blocks, summed exactly."""
    w = blocks.select("number", F.explode("withdrawals").alias("w"))
    return w.groupBy(F.col("w.address").alias("address")).agg(
        F.count(F.lit(1)).alias("n_withdrawals"),
        F.sum(F.col("w.amount").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_amount"),
        F.min("number").alias("first_block"),
        F.max("number").alias("last_block"),
    )


def run_state_daily(dag_run: DataFrame) -> DataFrame:
    """Finished runs per (UTC day of end, job, state)."""
    return (
        dag_run.where(F.col("end_date").isNotNull())
        .groupBy(utc_date("end_date").alias("day"), "dag_id", "state")
        .agg(F.count(F.lit(1)).alias("n_runs"))
    )


def run_duration_stats(dag_run: DataFrame) -> DataFrame:
    """Per job, over runs with both start and end: count, mean and maximum run time in
    seconds (microsecond precision) and failures."""
    seconds = (F.unix_micros("end_date") - F.unix_micros("start_date")) / F.lit(1_000_000.0)
    return (
        dag_run.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .groupBy("dag_id")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.avg(seconds).alias("avg_seconds"),
            F.max(seconds).alias("max_seconds"),
            F.count_if(F.col("state") == "failed").alias("n_failed"),
        )
    )


def failed_runs_by_tag(dag_run: DataFrame, dag_tag: DataFrame) -> DataFrame:
    """Per tag: runs of the jobs carrying it, and the failed ones.  Runs are
    counted per job first, so the join is one row per job."""
    per_job = dag_run.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("state") == "failed").alias("f")
    )
    return (
        dag_tag.join(per_job, "dag_id", "left")
        .groupBy(F.col("name").alias("tag"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_runs"),
            F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("n_failed"),
        )
    )


# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_senders(token_transfers: DataFrame) -> DataFrame:
    """Per UTC day: approximate distinct senders and receivers, exact row count."""
    return token_transfers.groupBy(utc_date("block_timestamp").alias("day")).agg(
        F.approx_count_distinct("from_address", DISTINCT_RSD).alias("senders"),
        F.approx_count_distinct("to_address", DISTINCT_RSD).alias("receivers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_quantity_quantiles(ledger_rows: DataFrame) -> DataFrame:
    """Per transfer type: approximate median, 90th and 99th percentile of quantity."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        ledger_rows.where(F.col("quantity").isNotNull())
        .groupBy("transfer_type")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
        .select("transfer_type", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def heavy_hitter_tokens(token_transfers: DataFrame, share: float = 0.01) -> DataFrame:
    """Token addresses holding at least ``share`` of all transfer rows.

    Counts are combined map-side, so the shuffle carries one partial count per
    token and task; the estimate is the exact count.
    """
    counts = token_transfers.groupBy("token_address").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def approx_distinct_counterparties(token_transfers: DataFrame, min_rows: int = 1000) -> DataFrame:
    """Tokens with at least ``min_rows`` transfers: exact rows, approximate distinct receivers."""
    return (
        token_transfers.groupBy("token_address")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("to_address", DISTINCT_RSD).alias("receivers"),
        )
        .where(F.col("n_rows") >= min_rows)
    )


# DuckDB statements for the exact reports above.
RUN_STATE_DAILY_SQL = """
SELECT CAST(end_date AT TIME ZONE 'UTC' AS DATE) AS day, dag_id, state, count(*) AS n_runs
FROM dag_run WHERE end_date IS NOT NULL GROUP BY ALL
"""

RUN_DURATION_STATS_SQL = """
SELECT dag_id, count(*) AS n_runs,
       avg(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS avg_seconds,
       max(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS max_seconds,
       count(*) FILTER (WHERE state = 'failed') AS n_failed
FROM dag_run WHERE start_date IS NOT NULL AND end_date IS NOT NULL GROUP BY dag_id
"""

FAILED_RUNS_BY_TAG_SQL = """
SELECT t.name AS tag, count(r.id) AS n_runs, count(r.id) FILTER (WHERE r.state = 'failed') AS n_failed
FROM dag_tag t LEFT JOIN dag_run r ON r.dag_id = t.dag_id GROUP BY t.name
"""

TOP_TOKENS_BY_TRANSFERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, token_address) AS INTEGER) AS rank, token_address, n_rows,
       n_rows / (SELECT count(*) FROM token_transfers) AS share
FROM (SELECT token_address, count(*) AS n_rows FROM token_transfers GROUP BY token_address)
ORDER BY n_rows DESC, token_address LIMIT 20
"""

WITHDRAWAL_TOTALS_BY_ADDRESS_SQL = """
SELECT w.address AS address, count(*) AS n_withdrawals,
       CAST(sum(CAST(w.amount AS HUGEINT)) AS DECIMAL(38,0)) AS total_amount,
       min(number) AS first_block, max(number) AS last_block
FROM (SELECT number, unnest(withdrawals) AS w FROM blocks) GROUP BY w.address
"""


def _epoch_day_sql(column: str) -> str:
    return f"CAST(to_timestamp({column}) AT TIME ZONE 'UTC' AS DATE)"


# Statements over the ledger legs; ``$from_date`` and ``$to_date`` bound the days.
ADDRESS_NET_FLOWS_SQL = f"""
WITH legs AS ({ledger_sql.TRANSFERS_EXTERNAL_SQL} UNION ALL {ledger_sql.TRANSFERS_INTERNAL_SQL}
              UNION ALL {ledger_sql.TRANSFERS_WITHDRAWAL_SQL}),
addrs AS (SELECT from_address AS address FROM legs WHERE from_address IS NOT NULL
          UNION SELECT to_address FROM legs WHERE to_address IS NOT NULL)
SELECT a.address,
       coalesce((SELECT sum(quantity) FROM legs WHERE from_address = a.address), 0) AS sent,
       coalesce((SELECT sum(quantity) FROM legs WHERE to_address = a.address), 0) AS received,
       coalesce((SELECT sum(quantity) FROM legs WHERE to_address = a.address), 0)
         - coalesce((SELECT sum(quantity) FROM legs WHERE from_address = a.address), 0) AS net,
       (SELECT count(*) FROM legs WHERE from_address = a.address OR to_address = a.address) AS n_transfers
FROM addrs a
"""

TOKEN_DAILY_VOLUME_SQL = f"""
SELECT {_epoch_day_sql("txn_ts")} AS day, contract_address, count(*) AS n_rows, sum(quantity) AS total_quantity,
       count(DISTINCT from_address) AS n_senders, count(DISTINCT to_address) AS n_receivers
FROM ({ledger_sql.TRANSFERS_TOKEN_SQL}) WHERE transfer_type = 10 GROUP BY ALL
"""

NFT_MINTS_DAILY_SQL = f"""
SELECT {_epoch_day_sql("txn_ts")} AS day, contract_address, count(*) AS n_mints,
       count(DISTINCT to_address) AS n_receivers
FROM ({ledger_sql.TRANSFERS_TOKEN_SQL})
WHERE transfer_type = 200 AND from_address = '{ZERO_ADDRESS}' GROUP BY ALL
"""

HEAVY_HITTER_TOKENS_SQL = """
SELECT token_address, count(*) AS est_rows FROM token_transfers GROUP BY token_address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM token_transfers)
"""

TRANSFER_IDS_SQL = f"""
SELECT count(*) AS n_rows, count(*) AS n_distinct_ids, count(*) AS n_wellformed
FROM ({ledger_sql.ALL_TRANSFERS_SQL})
"""

TOKEN_NET_POSITIONS_SQL = f"""
WITH t AS (SELECT * FROM ({ledger_sql.TRANSFERS_TOKEN_SQL}) WHERE transfer_type = 10),
sides AS (
  SELECT contract_address, to_address AS address,
         CASE WHEN from_address IS NOT DISTINCT FROM to_address THEN 0 ELSE coalesce(quantity, 0) END AS q
  FROM t WHERE to_address IS NOT NULL
  UNION ALL
  SELECT contract_address, from_address, -coalesce(quantity, 0) FROM t
  WHERE from_address IS NOT NULL AND from_address IS DISTINCT FROM to_address)
SELECT contract_address, address, sum(q) AS net_quantity, count(*) AS n_transfers FROM sides GROUP BY ALL
"""
