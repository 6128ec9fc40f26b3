"""The unified transfer ledger: token, external, internal and withdrawal legs.

Each leg is a filter and a projection onto the same 13 columns; the ledger is
their bag union, with a random UUID per row.  Nothing is de-duplicated, so
repeated source rows stay repeated.  Amounts are divided by 10^6 whatever the
asset.

Plan notes: each leg's day window is a range on its own timestamp column and
is pushed into its scan.  The token leg's contract lookup is a left join on
``token_address``; it is never date-filtered, since contracts predate their
transfers.  The lookup is first reduced to the addresses that change the
result (NFT collections and redeployed addresses, with per-kind row counts),
which Spark can broadcast on measured size so the transfers are not shuffled;
when it is too large to broadcast, one token address can still carry a large
share of all transfers, and adaptive execution splits that skewed partition.
The union adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import DECIMAL_TEXT, lenient_quantity, scaled_wei, strict_quantity
from ledgerline.schemas import LEDGER, column_names

# The zero address: '0x' followed by 40 zeros.
ZERO_ADDRESS = "0x" + "0" * 40

# Transfer type codes of the ledger.
TOKEN_FUNGIBLE = 10
TOKEN_NFT = 200
EXTERNAL = 1
INTERNAL = 2
WITHDRAWAL = 3

LEDGER_COLUMNS = column_names(LEDGER)
LEG_COLUMNS = [c for c in LEDGER_COLUMNS if c != "id"]


def _leg(
    df: DataFrame,
    *,
    txn_hash: Column,
    transfer_type: Column,
    ref_index: Column,
    ts: Column,
    contract_address: Column,
    from_address: Column,
    to_address: Column,
    token_id: Column,
    quantity: Column,
    block_hash: Column | None = None,
    block_number: Column | None = None,
) -> DataFrame:
    block_hash = F.col("block_hash") if block_hash is None else block_hash
    block_number = F.col("block_number") if block_number is None else block_number
    return df.select(
        txn_hash.cast("string").alias("txn_hash"),
        block_hash.alias("block_hash"),
        transfer_type.cast("long").alias("transfer_type"),
        ref_index.cast("long").alias("ref_index"),
        block_number.cast("long").alias("block_number"),
        F.unix_seconds(ts).alias("txn_ts"),
        contract_address.alias("contract_address"),
        from_address.alias("from_address"),
        to_address.alias("to_address"),
        token_id.alias("token_id"),
        quantity.cast("double").alias("quantity"),
        F.lit(ZERO_ADDRESS).alias("operator_address"),
    )


def contract_kinds(contracts: DataFrame) -> DataFrame:
    """The contract addresses that change the token leg, with how many of their rows
    are ERC-721 (``_n_nft``) and how many are not (``_n_plain``).

    An address with exactly one non-ERC-721 row gives the same single fungible
    row as an unknown address, so it is left out; what remains are NFT
    collections and redeployed addresses, a small share of all contracts.
    """
    nft = F.coalesce(F.col("is_erc721"), F.lit(False))
    kinds = (
        contracts.where(F.col("address").isNotNull())
        .groupBy(F.col("address").alias("_contract"))
        .agg(F.count_if(nft).alias("_n_nft"), F.count_if(~nft).alias("_n_plain"))
    )
    return kinds.where((F.col("_n_nft") > 0) | (F.col("_n_nft") + F.col("_n_plain") > 1))


def expand_by_kind(rows: DataFrame, kinds: DataFrame, address: Column) -> DataFrame:
    """``rows`` with one row per contract row at ``address`` (one when there is none, or
    ``address`` is null), and ``_is_erc721`` telling the kind of that match.

    The hashes change no match.  They spread the rows without an address, which would
    all meet in one task when ``kinds`` is too large to broadcast."""
    spread = F.when(address.isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(address))
    joined = rows.join(kinds, (spread == F.xxhash64(kinds["_contract"])) & (address == kinds["_contract"]), "left")
    flags = F.when(F.col("_contract").isNull(), F.array(F.lit(False))).otherwise(
        F.concat(
            F.array_repeat(F.lit(True), F.col("_n_nft").cast("int")),
            F.array_repeat(F.lit(False), F.col("_n_plain").cast("int")),
        )
    )
    return joined.select(*rows.columns, F.explode(flags).alias("_is_erc721"))


def transfers_by_kind(token_transfers: DataFrame, contracts: DataFrame, window: Column) -> DataFrame:
    """The window's token transfers, one row per matching contract row (one row when
    none matches), with ``_is_erc721`` telling the kind of that match."""
    return expand_by_kind(token_transfers.where(window), contract_kinds(contracts), F.col("token_address"))


def token_leg(token_transfers: DataFrame, contracts: DataFrame, window: Column) -> DataFrame:
    """ERC-20 and ERC-721 transfers.  Every contract row with the exact token address
    gives a row; an unknown address gives one row and counts as fungible.

    The lookup is :func:`contract_kinds`, joined many-to-one: a transfer of an
    address listed there expands to one row per matching contract row (ERC-721
    ones first), any other transfer stays one fungible row.  The lookup is
    small enough for Spark to broadcast on measured size in most chains, in
    which case the transfers are never shuffled.
    """
    expanded = transfers_by_kind(token_transfers, contracts, window)
    nft = F.col("_is_erc721")
    return _leg(
        expanded,
        txn_hash=F.col("transaction_hash"),
        transfer_type=F.when(nft, F.lit(TOKEN_NFT)).otherwise(F.lit(TOKEN_FUNGIBLE)),
        ref_index=F.col("log_index"),
        ts=F.col("block_timestamp"),
        contract_address=F.col("token_address"),
        from_address=F.col("from_address"),
        to_address=F.col("to_address"),
        token_id=F.when(nft, F.col("value")).otherwise(F.lit("0")),
        quantity=F.when(nft, F.lit(1.0)).otherwise(lenient_quantity("value")),
    )


def unclassified_leg(token_transfers: DataFrame) -> DataFrame:
    """Token transfers whose contracts are still to be looked up by :func:`classify`: the
    type is null, and ``token_id`` holds the raw value."""
    return _leg(
        token_transfers,
        txn_hash=F.col("transaction_hash"),
        transfer_type=F.lit(None),
        ref_index=F.col("log_index"),
        ts=F.col("block_timestamp"),
        contract_address=F.col("token_address"),
        from_address=F.col("from_address"),
        to_address=F.col("to_address"),
        token_id=F.col("value"),
        quantity=lenient_quantity("value"),
    )


def classify(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """Ledger rows in which those of :func:`unclassified_leg` have become what
    :func:`token_leg` gives with the lookup ``kinds``; rows of other legs stay."""
    is_token, nft = F.col("transfer_type").isNull(), F.col("_is_erc721")
    return expand_by_kind(rows, kinds, F.when(is_token, F.col("contract_address"))).withColumns({
        "token_id": F.when(is_token & ~nft, F.lit("0")).otherwise(F.col("token_id")),
        "quantity": F.when(is_token & nft, F.lit(1.0)).otherwise(F.col("quantity")),
        "transfer_type": F.when(~is_token, F.col("transfer_type")).when(nft, F.lit(TOKEN_NFT)).otherwise(F.lit(TOKEN_FUNGIBLE)),
    }).drop("_is_erc721")


def external_leg(transactions: DataFrame, window: Column) -> DataFrame:
    """Transactions carrying value; failed ones and contract creations included."""
    tx = transactions.where(window & (F.col("value") > 0))
    return _leg(
        tx,
        txn_hash=F.col("hash"),
        transfer_type=F.lit(EXTERNAL),
        ref_index=F.lit(0),
        ts=F.col("block_timestamp"),
        contract_address=F.lit(ZERO_ADDRESS),
        from_address=F.col("from_address"),
        to_address=F.col("to_address"),
        token_id=F.lit("0"),
        quantity=scaled_wei("value"),
    )


def internal_trace_filter() -> Column:
    """Value-carrying calls other than delegate calls, with both endpoints known.
    A NULL call type drops out (plain inequality, not null-safe)."""
    return (
        F.col("call_type").isNotNull()
        & (F.col("call_type") != F.lit("delegatecall"))
        & F.col("from_address").isNotNull()
        & F.col("to_address").isNotNull()
        & (F.col("value") > 0)
    )


def internal_leg(traces: DataFrame, window: Column) -> DataFrame:
    """Internal native transfers from traces; status and errors are ignored."""
    tr = traces.where(window & internal_trace_filter())
    return _leg(
        tr,
        txn_hash=F.col("transaction_hash"),
        transfer_type=F.lit(INTERNAL),
        ref_index=F.lit(0),
        ts=F.col("block_timestamp"),
        contract_address=F.lit(ZERO_ADDRESS),
        from_address=F.col("from_address"),
        to_address=F.col("to_address"),
        token_id=F.lit("0"),
        quantity=scaled_wei("value"),
    )


def withdrawal_leg(blocks: DataFrame, window: Column) -> DataFrame:
    """One row per validator withdrawal; NULL or empty arrays give none.  An amount
    that is not a number fails the job."""
    w = blocks.where(window).select(
        "hash", "number", "timestamp", F.explode("withdrawals").alias("w")
    )
    return _leg(
        w,
        txn_hash=F.col("w.index").cast("string"),
        transfer_type=F.lit(WITHDRAWAL),
        ref_index=F.col("w.index"),
        ts=F.col("timestamp"),
        contract_address=F.lit(ZERO_ADDRESS),
        from_address=F.lit(ZERO_ADDRESS),
        to_address=F.col("w.address"),
        token_id=F.lit("0"),
        quantity=strict_quantity(F.col("w.amount"), "withdrawal amount"),
        block_hash=F.col("hash"),
        block_number=F.col("number"),
    )


def with_ids(df: DataFrame) -> DataFrame:
    """Add a random UUID per row.  Ids are fixed only once written: persist the
    result and read it back before using the ids."""
    return df.withColumn("id", F.expr("uuid()")).select(*LEDGER_COLUMNS)


def ledger_legs(
    token_transfers: DataFrame,
    contracts: DataFrame,
    transactions: DataFrame,
    traces: DataFrame,
    blocks: DataFrame,
    window_of,
) -> DataFrame:
    """Bag union of the four legs, without ids.  ``window_of(ts_column_name)`` gives
    each leg's window predicate on its own timestamp column."""
    return (
        token_leg(token_transfers, contracts, window_of("block_timestamp"))
        .unionByName(external_leg(transactions, window_of("block_timestamp")))
        .unionByName(internal_leg(traces, window_of("block_timestamp")))
        .unionByName(withdrawal_leg(blocks, window_of("timestamp")))
    )


def ledger(token_transfers, contracts, transactions, traces, blocks, window_of) -> DataFrame:
    """The unified ledger with a fresh id per row."""
    return with_ids(ledger_legs(token_transfers, contracts, transactions, traces, blocks, window_of))


# DuckDB statements for the legs, used to test the plans above (``$from_date``
# and ``$to_date`` are ISO dates of a closed range of UTC days; ids are left
# out because they are random).


def _day_sql(column: str) -> str:
    return (f"{column} >= TIMESTAMPTZ '$from_date 00:00:00+00' "
            f"AND {column} < TIMESTAMPTZ '$to_date 00:00:00+00' + INTERVAL 1 DAY")


# The decimal-text pattern, with "$" doubled for string.Template substitution.
_DECIMAL_RE = DECIMAL_TEXT.replace("$", "$$")

TRANSFERS_TOKEN_SQL = f"""
SELECT tt.transaction_hash AS txn_hash, tt.block_hash,
       CAST(CASE WHEN coalesce(ct.is_erc721, false) THEN 200 ELSE 10 END AS BIGINT) AS transfer_type,
       tt.log_index AS ref_index, tt.block_number, CAST(epoch(tt.block_timestamp) AS BIGINT) AS txn_ts,
       tt.token_address AS contract_address, tt.from_address, tt.to_address,
       CASE WHEN coalesce(ct.is_erc721, false) THEN tt.value ELSE '0' END AS token_id,
       CASE WHEN coalesce(ct.is_erc721, false) THEN 1.0
            WHEN regexp_full_match(tt.value, '{_DECIMAL_RE}')
                 AND abs(CAST(regexp_extract(tt.value, '{_DECIMAL_RE}', 1) AS DOUBLE)) <= 5.7896044618658098e38
            THEN CAST(regexp_extract(tt.value, '{_DECIMAL_RE}', 1) AS DOUBLE) / 1e6 END AS quantity,
       '{ZERO_ADDRESS}' AS operator_address
FROM token_transfers tt LEFT JOIN contracts ct ON tt.token_address = ct.address
WHERE {_day_sql("tt.block_timestamp")}
"""

TRANSFERS_EXTERNAL_SQL = f"""
SELECT hash AS txn_hash, block_hash, CAST(1 AS BIGINT) AS transfer_type, CAST(0 AS BIGINT) AS ref_index,
       block_number, CAST(epoch(block_timestamp) AS BIGINT) AS txn_ts, '{ZERO_ADDRESS}' AS contract_address,
       from_address, to_address, '0' AS token_id, CAST(value AS DOUBLE) / 1e6 AS quantity,
       '{ZERO_ADDRESS}' AS operator_address
FROM transactions WHERE value > 0 AND {_day_sql("block_timestamp")}
"""

TRANSFERS_INTERNAL_SQL = f"""
SELECT transaction_hash AS txn_hash, block_hash, CAST(2 AS BIGINT) AS transfer_type, CAST(0 AS BIGINT) AS ref_index,
       block_number, CAST(epoch(block_timestamp) AS BIGINT) AS txn_ts, '{ZERO_ADDRESS}' AS contract_address,
       from_address, to_address, '0' AS token_id, CAST(value AS DOUBLE) / 1e6 AS quantity,
       '{ZERO_ADDRESS}' AS operator_address
FROM traces
WHERE call_type != 'delegatecall' AND from_address IS NOT NULL AND to_address IS NOT NULL
  AND value > 0 AND {_day_sql("block_timestamp")}
"""

TRANSFERS_WITHDRAWAL_SQL = f"""
SELECT CAST(w.index AS VARCHAR) AS txn_hash, hash AS block_hash, CAST(3 AS BIGINT) AS transfer_type,
       w.index AS ref_index, number AS block_number, CAST(epoch(timestamp) AS BIGINT) AS txn_ts,
       '{ZERO_ADDRESS}' AS contract_address, '{ZERO_ADDRESS}' AS from_address, w.address AS to_address,
       '0' AS token_id, CAST(w.amount AS DOUBLE) / 1e6 AS quantity, '{ZERO_ADDRESS}' AS operator_address
FROM (SELECT hash, number, timestamp, unnest(withdrawals) AS w FROM blocks
      WHERE {_day_sql("timestamp")})
"""

ALL_TRANSFERS_SQL = (
    TRANSFERS_TOKEN_SQL + " UNION ALL " + TRANSFERS_EXTERNAL_SQL + " UNION ALL "
    + TRANSFERS_INTERNAL_SQL + " UNION ALL " + TRANSFERS_WITHDRAWAL_SQL
)

SAFE_QUANTITY_SQL = f"""
SELECT value, count(*) AS n_rows,
       CASE WHEN regexp_full_match(value, '{_DECIMAL_RE}')
                 AND abs(CAST(regexp_extract(value, '{_DECIMAL_RE}', 1) AS DOUBLE)) <= 5.7896044618658098e38
            THEN CAST(regexp_extract(value, '{_DECIMAL_RE}', 1) AS DOUBLE) / 1e6 END AS quantity
FROM token_transfers GROUP BY value
"""

TOKEN_VALUE_QUARANTINE_SQL = f"""
SELECT tt.transaction_hash, tt.log_index, tt.token_address, tt.value
FROM token_transfers tt LEFT JOIN contracts ct ON tt.token_address = ct.address
WHERE {_day_sql("tt.block_timestamp")} AND NOT coalesce(ct.is_erc721, false)
  AND (CASE WHEN regexp_full_match(tt.value, '{_DECIMAL_RE}')
                 AND abs(CAST(regexp_extract(tt.value, '{_DECIMAL_RE}', 1) AS DOUBLE)) <= 5.7896044618658098e38
            THEN 1 END) IS NULL
"""
