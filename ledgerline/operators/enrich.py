"""Transaction enrichment: each transaction with the contracts and tokens of its block.

The join key is the block number only, so a transaction pairs with every
contract and every token created in its block (``T x C x K`` rows per block,
``T x C x max(K, 1)`` with the left token join).  This is the serving table's
definition and is kept as is: summing ``quantity`` over it overcounts, which
:func:`overcount_report` measures without materialising the fan-out.

Plan notes: the day window is a range on ``block_timestamp`` and reaches the
Parquet scan as pushed filters; the lookup sides are projected to two columns
before the join.  Because the key is the block number, only lookup rows inside
the window transactions' ``[min, max]`` block range can match: that range is
read first (two numbers, one pass over two pruned columns) and pushed into the
``contracts`` and ``tokens`` scans, so a short window never scans or shuffles
the whole history of contracts and tokens.  Spark picks broadcast or sort-merge by measured size, and
adaptive execution splits a hot block's partition when one block holds many
contracts.  The per-block reports aggregate each side first and join counts,
so their shuffles carry one row per block rather than the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.windows import DateLike, in_days, utc_date, utc_hour
from ledgerline.schemas import ENRICHED, column_names

ENRICHED_COLUMNS = column_names(ENRICHED)


def block_range(transactions: DataFrame) -> tuple[int, int] | None:
    """Smallest and largest block number of the given transactions (None if empty)."""
    row = transactions.agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).first()
    return None if row is None or row.lo is None else (int(row.lo), int(row.hi))


def in_block_range(df: DataFrame, bounds: tuple[int, int] | None) -> DataFrame:
    """Rows whose block number lies in ``bounds``; no rows when there are no bounds."""
    if bounds is None:
        return df.where(F.lit(False))
    return df.where(F.col("block_number").between(F.lit(bounds[0]), F.lit(bounds[1])))


def enrich(
    transactions: DataFrame,
    contracts: DataFrame,
    tokens: DataFrame,
    window: Column,
    token_join: str = "left",
    *,
    prune_lookups: bool = True,
) -> DataFrame:
    """Enriched transactions for the rows of ``transactions`` selected by ``window``.

    ``token_join`` is ``"left"`` (blocks without a token keep their rows with a
    NULL ``token_id``) or ``"inner"`` (they give none).  Blocks without a
    contract always give none.  Repeated contract or token rows repeat output.
    ``prune_lookups`` restricts the lookups to the window's block range first.
    """
    if token_join not in ("left", "inner"):
        raise ValueError(f"token_join must be 'left' or 'inner', not {token_join!r}")
    if prune_lookups:
        bounds = block_range(transactions.where(window))
        contracts = in_block_range(contracts, bounds)
        tokens = in_block_range(tokens, bounds)
    t = transactions.where(window).select(
        F.col("hash").alias("txn_hash"),
        "block_hash",
        F.col("transaction_type").alias("transfer_type"),
        F.col("transaction_index").alias("ref_index"),
        "block_number",
        "from_address",
        "to_address",
        F.col("value").alias("quantity"),
        F.col("block_timestamp").alias("txn_ts"),
    )
    c = contracts.select("block_number", F.col("address").alias("contract_address"))
    k = tokens.select("block_number", F.col("symbol").alias("token_id"))
    joined = t.join(c, "block_number", "inner").join(k, "block_number", token_join)
    return joined.select(
        "txn_hash",
        "block_hash",
        "transfer_type",
        "ref_index",
        "block_number",
        "from_address",
        "to_address",
        "contract_address",
        "quantity",
        "txn_ts",
        "token_id",
        F.col("block_hash").alias("operator_address"),
        utc_hour("txn_ts").alias("update_time"),
    )


def _block_counts(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("block_number").isNotNull()).groupBy("block_number").agg(
        F.count(F.lit(1)).alias(name)
    )


def fanout_by_block(
    transactions: DataFrame, contracts: DataFrame, tokens: DataFrame, window: Column
) -> DataFrame:
    """Per block with window transactions: the three side counts and the rows each
    join variant produces.  Counts are aggregated before they are joined, and the
    lookups are read only over the window's block range."""
    bounds = block_range(transactions.where(window))
    t = _block_counts(transactions.where(window), "n_transactions")
    c = _block_counts(in_block_range(contracts, bounds), "n_contracts")
    k = _block_counts(in_block_range(tokens, bounds), "n_tokens")
    counted = (
        t.join(c, "block_number", "left")
        .join(k, "block_number", "left")
        .fillna(0, ["n_contracts", "n_tokens"])
    )
    tc = F.col("n_transactions") * F.col("n_contracts")
    return counted.select(
        "block_number",
        "n_transactions",
        "n_contracts",
        "n_tokens",
        F.when(F.col("n_contracts") > 0, tc * F.greatest(F.col("n_tokens"), F.lit(1)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("left_rows"),
        (tc * F.col("n_tokens")).cast("long").alias("inner_rows"),
    )


def dropped_transactions(transactions: DataFrame, contracts: DataFrame, window: Column) -> DataFrame:
    """Window transactions whose block created no contract (absent from the enrichment).
    The contract side is read over the window's block range only and reduced to
    distinct block numbers before the anti-join."""
    bounds = block_range(transactions.where(window))
    with_contracts = in_block_range(contracts, bounds).select("block_number").distinct()
    return (
        transactions.where(window)
        .select("hash", "block_number", "block_timestamp")
        .join(with_contracts, "block_number", "left_anti")
        .select("hash", "block_number", "block_timestamp")
    )


def contract_totals(transactions: DataFrame, contracts: DataFrame, tokens: DataFrame) -> DataFrame:
    """What a sum over the enriched table (left token join, all time) gives per contract
    address: rows, distinct transactions and the summed quantity, which counts a
    transaction's value once for each of its rows.

    The enriched rows of a block are every combination of its transactions, contracts and
    tokens.  So each side is summed up by block, and the sums are multiplied instead of the
    rows: nothing grows beyond one row for each block and contract.
    """
    t = transactions.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("hash").alias("n_hashes"), F.sum("value").cast("decimal(38,0)").alias("value")
    )
    c = contracts.groupBy("block_number", F.col("address").alias("contract_address")).agg(F.count(F.lit(1)).alias("n_contracts"))
    k = _block_counts(tokens, "n_tokens")
    copies = F.col("n_contracts") * F.greatest(F.coalesce("n_tokens", F.lit(1)), F.lit(1))  # of each transaction
    return c.join(t, "block_number").join(k, "block_number", "left").groupBy("contract_address").agg(
        F.sum(F.col("n") * copies).alias("n_rows"),
        F.sum("n_hashes").alias("n_transactions"),
        F.sum((F.col("value") * copies.cast("decimal(18,0)")).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_quantity"),
    )


def overcount_report(
    transactions: DataFrame,
    contracts: DataFrame,
    tokens: DataFrame,
    from_date: DateLike,
    to_date: DateLike,
) -> DataFrame:
    """Per UTC day with transactions: the left enrichment's row count and summed
    quantity next to the true value of the transactions it covers (zeros on a day
    whose transactions all drop out).

    Each transaction appears ``n_contracts * max(n_tokens, 1)`` times in the
    enrichment, so the report joins transactions to per-block multipliers
    (many-to-one) instead of building the fan-out.
    """
    window = in_days("block_timestamp", from_date, to_date)
    bounds = block_range(transactions.where(window))
    c = _block_counts(in_block_range(contracts, bounds), "n_contracts")
    k = _block_counts(in_block_range(tokens, bounds), "n_tokens")
    mult = c.join(k, "block_number", "left").select(
        "block_number",
        (F.col("n_contracts") * F.greatest(F.coalesce(F.col("n_tokens"), F.lit(0)), F.lit(1))).alias("m"),
    )
    t = transactions.where(window).select(
        "block_number", "value", utc_date("block_timestamp").alias("day")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    covered = F.col("m").isNotNull()
    return (
        t.join(mult, "block_number", "left")
        .groupBy("day")
        .agg(
            F.count("m").alias("n_transactions"),
            F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("enriched_rows"),
            F.coalesce(F.sum(F.when(covered, F.col("value"))), zero).cast("decimal(38,0)").alias("true_value"),
            F.coalesce(F.sum(F.col("value") * F.col("m").cast("decimal(20,0)")), zero)
            .cast("decimal(38,0)")
            .alias("enriched_value"),
        )
        .select("day", "n_transactions", "enriched_rows", "true_value", "enriched_value")
    )


# DuckDB statements stating the same results over the raw tables, used to test
# the plans above.  ``$from_date`` and ``$to_date`` are ISO dates.  The window
# is written in the truncating form on purpose, to check the range rewrite.
_ENRICH_SELECT = """
SELECT t.hash AS txn_hash, t.block_hash, t.transaction_type AS transfer_type,
       t.transaction_index AS ref_index, t.block_number, t.from_address, t.to_address,
       c.address AS contract_address, t.value AS quantity, t.block_timestamp AS txn_ts,
       k.symbol AS token_id, t.block_hash AS operator_address,
       CAST(EXTRACT(HOUR FROM (t.block_timestamp AT TIME ZONE 'UTC')) AS BIGINT) AS update_time
FROM transactions t
JOIN contracts c ON t.block_number = c.block_number
$join_kind JOIN tokens k ON t.block_number = k.block_number
"""

ENRICH_LEFT_SQL = _ENRICH_SELECT.replace("$join_kind", "LEFT") + """
WHERE date_trunc('day', t.block_timestamp AT TIME ZONE 'UTC') >= DATE '$from_date'
  AND date_trunc('day', t.block_timestamp AT TIME ZONE 'UTC') <= DATE '$to_date'
"""

ENRICH_INNER_SQL = _ENRICH_SELECT.replace("$join_kind", "INNER") + """
WHERE date_trunc('day', t.block_timestamp AT TIME ZONE 'UTC') >= DATE '$from_date'
  AND date_trunc('day', t.block_timestamp AT TIME ZONE 'UTC') <= DATE '$to_date'
"""

ENRICH_SINCE_SQL = _ENRICH_SELECT.replace("$join_kind", "LEFT") + """
WHERE date_trunc('day', t.block_timestamp AT TIME ZONE 'UTC') >= DATE '$from_date'
"""

FANOUT_BY_BLOCK_SQL = """
WITH t AS (
  SELECT block_number, count(*) AS n_transactions FROM transactions
  WHERE block_timestamp >= TIMESTAMPTZ '$from_date 00:00:00+00'
    AND block_timestamp < TIMESTAMPTZ '$to_date 00:00:00+00' + INTERVAL 1 DAY
  GROUP BY block_number),
c AS (SELECT block_number, count(*) AS n FROM contracts GROUP BY block_number),
k AS (SELECT block_number, count(*) AS n FROM tokens GROUP BY block_number)
SELECT t.block_number, t.n_transactions, coalesce(c.n, 0) AS n_contracts, coalesce(k.n, 0) AS n_tokens,
       CAST(CASE WHEN coalesce(c.n, 0) > 0 THEN t.n_transactions * c.n * greatest(coalesce(k.n, 0), 1)
            ELSE 0 END AS BIGINT) AS left_rows,
       CAST(t.n_transactions * coalesce(c.n, 0) * coalesce(k.n, 0) AS BIGINT) AS inner_rows
FROM t LEFT JOIN c USING (block_number) LEFT JOIN k USING (block_number)
"""

DROPPED_TRANSACTIONS_SQL = """
SELECT hash, block_number, block_timestamp FROM transactions t
WHERE block_timestamp >= TIMESTAMPTZ '$from_date 00:00:00+00'
  AND block_timestamp < TIMESTAMPTZ '$to_date 00:00:00+00' + INTERVAL 1 DAY
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.block_number = t.block_number)
"""

OVERCOUNT_REPORT_SQL = """
WITH e AS (""" + _ENRICH_SELECT.replace("$join_kind", "LEFT") + """
  WHERE t.block_timestamp >= TIMESTAMPTZ '$from_date 00:00:00+00'
    AND t.block_timestamp < TIMESTAMPTZ '$to_date 00:00:00+00' + INTERVAL 1 DAY),
agg AS (SELECT CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS enriched_rows,
               CAST(sum(quantity) AS DECIMAL(38,0)) AS enriched_value FROM e GROUP BY 1),
tx AS (SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_transactions,
              CAST(sum(value) AS DECIMAL(38,0)) AS true_value
       FROM transactions WHERE hash IN (SELECT txn_hash FROM e) GROUP BY 1),
days AS (SELECT DISTINCT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day FROM transactions
         WHERE block_timestamp >= TIMESTAMPTZ '$from_date 00:00:00+00'
           AND block_timestamp < TIMESTAMPTZ '$to_date 00:00:00+00' + INTERVAL 1 DAY)
SELECT day, coalesce(n_transactions, 0) AS n_transactions, coalesce(enriched_rows, 0) AS enriched_rows,
       coalesce(true_value, 0) AS true_value, coalesce(enriched_value, 0) AS enriched_value
FROM days LEFT JOIN agg USING (day) LEFT JOIN tx USING (day)
"""

CONTRACT_TOTALS_SQL = """
SELECT c.address AS contract_address, count(*) AS n_rows, count(DISTINCT t.hash) AS n_transactions,
       CAST(sum(t.value) AS DECIMAL(38,0)) AS total_quantity
FROM transactions t JOIN contracts c USING (block_number) LEFT JOIN tokens k USING (block_number)
GROUP BY c.address
"""
