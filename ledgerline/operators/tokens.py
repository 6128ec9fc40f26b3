"""Views of the whole token-transfer history: who owns each NFT, and amounts in token units.

Stored copies of a transfer (same transaction hash and log index) count once.
Addresses and token ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import long_numbers

TRANSFER_KEY = ["transaction_hash", "log_index"]
ZERO_ADDRESS = "0x" + "0" * 40


def nft_owners(token_transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """The present owner of every NFT: the receiver of its last transfer, with that
    transfer's time and the number of transfers.

    Transfers are ordered by block, log index and transaction hash.  The latest one is
    found by aggregation, so a collection or token with most of the rows is combined
    before the shuffle and never sorted as a whole.
    """
    collections = contracts.where("is_erc721").select(F.col("address").alias("token_address")).distinct()
    place = F.struct("block_number", "log_index", "transaction_hash")
    return (
        token_transfers.where(F.col("value").isNotNull())
        .join(collections, "token_address", "left_semi")
        .dropDuplicates(TRANSFER_KEY)
        .groupBy("token_address", F.col("value").alias("token_id"))
        .agg(F.max_by(F.struct("to_address", "block_timestamp"), place).alias("last"), F.count(F.lit(1)).alias("n_transfers"))
        .select("token_address", "token_id", F.col("last.to_address").alias("owner"),
                F.col("last.block_timestamp").alias("last_transfer"), "n_transfers")
    )


def in_token_units(value: Column, decimals: Column) -> Column:
    """``value / 10^decimals`` as the nearest double, read from one decimal text.  NULL
    unless ``value`` is 1 to 78 ASCII digits and ``decimals`` a whole number up to 255."""
    places = F.when(decimals.rlike(r"\A0*[0-9]{1,3}\z"), decimals.cast("int"))
    return F.when(
        value.rlike(r"\A[0-9]{1,78}\z") & (places <= 255), F.concat(value, F.lit("E-"), places.cast("string")).cast("double")
    )


def transfer_amounts(token_transfers: DataFrame, tokens: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every transfer with its token's symbol and name and the amount in that token's units.

    Of several token rows with one address, the one with the highest block number
    counts.  An NFT transfer has the amount 1.  What tokens and contracts say about an
    address is first reduced to one row, so transfers meet a single small lookup.
    """
    about = F.struct("symbol", "name", "decimals")
    described = tokens.select("address", "block_number", about.alias("token"), F.lit(False).alias("is_nft"))
    kinds = contracts.where("is_erc721").select("address", F.lit(True).alias("is_nft"))
    lookup = (
        described.unionByName(kinds, allowMissingColumns=True)
        .groupBy(F.col("address").alias("token_address"))
        .agg(F.max_by("token", "block_number").alias("token"), F.max("is_nft").alias("is_nft"))
    )
    is_nft = F.coalesce("is_nft", F.lit(False))
    return (
        token_transfers.dropDuplicates(TRANSFER_KEY)
        .join(lookup, "token_address", "left")
        .select(
            *TRANSFER_KEY, "block_timestamp", "token_address", "from_address", "to_address", "value",
            F.col("token.symbol").alias("symbol"), F.col("token.name").alias("name"), is_nft.alias("is_nft"),
            F.when(is_nft, 1.0).otherwise(in_token_units(F.col("value"), F.col("token.decimals"))).alias("amount"),
        )
    )


def supply_check(tokens: DataFrame, token_transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each fungible token's declared supply against what its transfers minted and burned.

    All sums are exact, whatever their length.  Amounts that are not 1 to 78 ASCII digits
    are counted and left out.  ``difference`` (supply less minted plus burned) is NULL for a
    supply that is not a number.
    """
    nfts = contracts.where("is_erc721").select("address").distinct()
    declared = tokens.join(nfts, "address", "left_anti").groupBy(F.col("address").alias("token_address")).agg(
        F.max_by("total_supply", "block_number").alias("total_supply")
    )
    longest = declared.agg(F.max(F.length("total_supply"))).first()[0] or 0
    parts = long_numbers.parts_for(max(78, longest))
    amount = long_numbers.split_digits(F.when(F.col("value").rlike(r"\A[0-9]{1,78}\z"), F.col("value")), parts)
    minted, burned = F.col("from_address") == ZERO_ADDRESS, F.col("to_address") == ZERO_ADDRESS
    summed = (
        token_transfers.join(declared, "token_address", "left_semi").dropDuplicates(TRANSFER_KEY)
        .select("token_address", amount.alias("amount"), minted.alias("minted"), burned.alias("burned"))
        .groupBy("token_address").agg(
            F.count(F.lit(1)).alias("n_transfers"), F.count_if(F.col("amount").isNull()).alias("n_unreadable"),
            long_numbers.sum_parts(F.col("amount"), parts).alias("moved"),
            long_numbers.sum_parts(F.col("amount"), parts, F.col("minted")).alias("minted"),
            long_numbers.sum_parts(F.col("amount"), parts, F.col("burned")).alias("burned"),
        )
    )
    nothing = F.array(*[F.lit(0).cast("decimal(38,0)")] * parts)
    total = lambda name: F.coalesce(F.col(name), nothing)
    supply = long_numbers.split_digits(F.when(F.col("total_supply").rlike(r"\A[0-9]+\z"), F.col("total_supply")), parts)
    change = long_numbers.add(total("burned"), long_numbers.negative(total("minted")))
    return declared.join(summed, "token_address", "left").select(
        "token_address", "total_supply", F.coalesce("n_transfers", F.lit(0)).alias("n_transfers"),
        F.coalesce("n_unreadable", F.lit(0)).alias("n_unreadable"),
        *[long_numbers.to_text(total(name)).alias(name) for name in ("moved", "minted", "burned")],
        long_numbers.to_text(long_numbers.add(supply, change)).alias("difference"),
    )


# DuckDB statements for the same results.
NFT_OWNERS_SQL = """
WITH once AS (
  SELECT DISTINCT ON (transaction_hash, log_index) * FROM token_transfers
  WHERE value IS NOT NULL AND token_address IN (SELECT address FROM contracts WHERE is_erc721)
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY token_address, value) AS n_transfers,
         row_number() OVER (PARTITION BY token_address, value
                            ORDER BY block_number DESC, log_index DESC, transaction_hash DESC) AS place
  FROM once
)
SELECT token_address, value AS token_id, to_address AS owner, block_timestamp AS last_transfer, n_transfers
FROM ranked WHERE place = 1
"""

TRANSFER_AMOUNTS_SQL = """
WITH once AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM token_transfers),
latest AS (SELECT DISTINCT ON (address) * FROM tokens ORDER BY address, block_number DESC)
SELECT t.transaction_hash, t.log_index, t.block_timestamp, t.token_address, t.from_address, t.to_address, t.value,
       k.symbol, k.name, n.address IS NOT NULL AS is_nft,
       CASE WHEN n.address IS NOT NULL THEN 1
            WHEN regexp_full_match(t.value, '[0-9]{1,78}') AND regexp_full_match(k.decimals, '[0-9]+')
                 AND TRY_CAST(k.decimals AS INTEGER) <= 255
            THEN CAST(t.value || 'e-' || CAST(TRY_CAST(k.decimals AS INTEGER) AS VARCHAR) AS DOUBLE) END AS amount
FROM once t LEFT JOIN latest k ON k.address = t.token_address
LEFT JOIN (SELECT DISTINCT address FROM contracts WHERE is_erc721) n ON n.address = t.token_address
"""
