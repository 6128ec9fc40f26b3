"""Data-quality reports on the chain and run tables.

Each report is an aggregation (repeats, redeploys, symbol text, orphans,
run-state checks) or a many-to-one join against ``blocks``; none collects
rows to the driver.  Joins are made after aggregating where the report only
needs counts, so their shuffles carry one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import NOT_NULL_COLUMNS
from ledgerline.sources.tables import read_table



def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values stored in more than one row, with their row count.  NULL keys
    group together (as one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1)


def token_transfer_duplicates(token_transfers: DataFrame) -> DataFrame:
    return repeated_keys(token_transfers, ["transaction_hash", "log_index"])


def trace_duplicates(traces: DataFrame) -> DataFrame:
    return repeated_keys(traces, ["transaction_hash", "trace_address"])


def contract_redeploys(contracts: DataFrame) -> DataFrame:
    """Contract addresses deployed at two or more distinct blocks."""
    return (
        contracts.groupBy("address")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("block_number").alias("n_blocks"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .where(F.col("n_blocks") >= 2)
    )


# Symbol categories that need care when staged or displayed, in report order.
SYMBOL_CATEGORIES = {
    "null": lambda s: s.isNull(),
    "empty": lambda s: s == "",
    "outer_space": lambda s: s.startswith(" ") | s.endswith(" "),
    "comma": lambda s: s.contains(","),
    "quote": lambda s: s.contains('"'),
    "newline": lambda s: s.contains("\n") | s.contains("\r"),
    "non_ascii": lambda s: s.rlike("[^\\x00-\\x7F]"),
    "backslash_n": lambda s: s == "\\N",
    "long": lambda s: F.char_length(s) > 64,
}


def token_symbol_audit(tokens: DataFrame) -> DataFrame:
    """Rows per symbol category in one pass; a row may count in several categories."""
    s = F.col("symbol")
    counts = tokens.agg(*[F.count_if(F.coalesce(test(s), F.lit(False))).alias(name)
                          for name, test in SYMBOL_CATEGORIES.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in SYMBOL_CATEGORIES)
    return counts.selectExpr(f"stack({len(SYMBOL_CATEGORIES)}, {stack}) AS (category, n_rows)")


def orphan_token_transfers(token_transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Token addresses of transfers that match no contract address exactly; ``case_only``
    when they match one after lower-casing."""
    per_token = token_transfers.groupBy("token_address").agg(F.count(F.lit(1)).alias("n_rows"))
    exact = contracts.select(F.col("address").alias("token_address")).distinct()
    lowered = contracts.select(F.lower("address").alias("_lower")).distinct().withColumn("case_only", F.lit(True))
    orphans = per_token.join(exact, "token_address", "left_anti")
    return (
        orphans.join(lowered, F.lower(orphans["token_address"]) == lowered["_lower"], "left")
        .select("token_address", "n_rows", F.coalesce(F.col("case_only"), F.lit(False)).alias("case_only"))
    )


def block_reference_check(blocks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows whose block is missing, and rows whose block hash or time
    differs from the block's.

    Each table is first reduced to its distinct (block number, hash, time)
    triples with row counts (combined map-side, about one row per block), so
    the join with ``blocks`` shuffles block-sized data rather than every row.
    Blocks are unique by number, so the join is many-to-one.
    """
    b = blocks.select(
        F.col("number").alias("_number"), F.col("hash").alias("_hash"), F.col("timestamp").alias("_ts")
    )
    parts = []
    for name, df in tables.items():
        refs = df.groupBy("block_number", "block_hash", "block_timestamp").agg(F.count(F.lit(1)).alias("_n"))
        j = refs.join(b, F.col("block_number") == F.col("_number"), "left")
        mismatch = F.col("_number").isNotNull() & (
            ~F.col("block_hash").eqNullSafe(F.col("_hash")) | ~F.col("block_timestamp").eqNullSafe(F.col("_ts"))
        )
        zero = F.lit(0).cast("long")
        parts.append(
            j.agg(
                F.coalesce(F.sum("_n"), zero).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("_number").isNull(), F.col("_n"))), zero).alias("n_missing"),
                F.coalesce(F.sum(F.when(mismatch, F.col("_n"))), zero).alias("n_mismatch"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_missing", "n_mismatch")
        )
    return reduce(DataFrame.unionByName, parts)


def block_parent_check(blocks: DataFrame) -> DataFrame:
    """Blocks whose ``parent_hash`` differs from the stored hash of block ``number - 1``.

    Blocks whose previous number is absent are not judged.  Block numbers are
    unique, so the self-join is one-to-one on both sides.
    """
    prev = blocks.select(F.col("number").alias("_prev"), F.col("hash").alias("stored_parent_hash"))
    return (
        blocks.join(prev, F.col("number") - 1 == F.col("_prev"), "inner")
        .where(~F.col("parent_hash").eqNullSafe(F.col("stored_parent_hash")))
        .select("number", "hash", "parent_hash", "stored_parent_hash")
    )


# Run-record checks: each name with the condition that flags a run.
RUN_PROBLEMS = {
    "finished_without_end": lambda: F.col("state").isin("success", "failed") & F.col("end_date").isNull(),
    "open_with_end": lambda: F.col("state").isin("running", "queued") & F.col("end_date").isNotNull(),
    "end_before_start": lambda: F.col("end_date") < F.col("start_date"),
    "queued_after_start": lambda: F.col("queued_at") > F.col("start_date"),
    "bad_run_id": lambda: ~F.col("run_id").startswith(F.concat(F.col("run_type"), F.lit("__"))),
}


def run_state_check(dag_run: DataFrame) -> DataFrame:
    """One row per (run, problem) that holds; comparisons with NULL do not hold."""
    flags = F.array(*[F.when(test(), F.lit(name)) for name, test in RUN_PROBLEMS.items()])
    return (
        dag_run.select("id", F.explode(F.array_compact(flags)).alias("problem"))
    )


def input_schema_validation(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Per (table, documented non-NULL column): the table's rows and the NULLs found.

    Each table is read with its declared schema; a missing or mistyped column
    fails the job.  One aggregation pass per table.
    """
    parts = []
    for name in tables or list(NOT_NULL_COLUMNS):
        cols = NOT_NULL_COLUMNS[name]
        df = read_table(spark, root, name, verify=True)
        counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counts.selectExpr(
                f"'{name}' AS table_name", "_n AS n_rows", f"stack({len(cols)}, {stack}) AS (column_name, n_null)"
            ).select("table_name", "column_name", "n_rows", "n_null")
        )
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements for the reports above.
TOKEN_TRANSFER_DUPLICATES_SQL = """
SELECT transaction_hash, log_index, count(*) AS n_copies FROM token_transfers
GROUP BY transaction_hash, log_index HAVING count(*) > 1
"""

TRACE_DUPLICATES_SQL = """
SELECT transaction_hash, trace_address, count(*) AS n_copies FROM traces
GROUP BY transaction_hash, trace_address HAVING count(*) > 1
"""

CONTRACT_REDEPLOYS_SQL = """
SELECT address, count(*) AS n_rows, count(DISTINCT block_number) AS n_blocks,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM contracts GROUP BY address HAVING count(DISTINCT block_number) >= 2
"""

ORPHAN_TOKEN_TRANSFERS_SQL = """
SELECT token_address, count(*) AS n_rows,
       bool_or(lower(token_address) IN (SELECT lower(address) FROM contracts WHERE address IS NOT NULL)) AS case_only
FROM token_transfers
WHERE token_address NOT IN (SELECT address FROM contracts WHERE address IS NOT NULL)
GROUP BY token_address
"""

TOKEN_SYMBOL_AUDIT_SQL = """
SELECT 'null' AS category, count(*) FILTER (WHERE symbol IS NULL) AS n_rows FROM tokens
UNION ALL SELECT 'empty', count(*) FILTER (WHERE symbol = '') FROM tokens
UNION ALL SELECT 'outer_space', count(*) FILTER (WHERE starts_with(symbol, ' ') OR ends_with(symbol, ' ')) FROM tokens
UNION ALL SELECT 'comma', count(*) FILTER (WHERE contains(symbol, ',')) FROM tokens
UNION ALL SELECT 'quote', count(*) FILTER (WHERE contains(symbol, '"')) FROM tokens
UNION ALL SELECT 'newline', count(*) FILTER (WHERE contains(symbol, chr(10)) OR contains(symbol, chr(13))) FROM tokens
UNION ALL SELECT 'non_ascii', count(*) FILTER (WHERE regexp_matches(symbol, '[^\\x00-\\x7F]')) FROM tokens
UNION ALL SELECT 'backslash_n', count(*) FILTER (WHERE symbol = '\\N') FROM tokens
UNION ALL SELECT 'long', count(*) FILTER (WHERE length(symbol) > 64) FROM tokens
"""

RUN_STATE_CHECK_SQL = """
SELECT id, 'finished_without_end' AS problem FROM dag_run WHERE state IN ('success', 'failed') AND end_date IS NULL
UNION ALL SELECT id, 'open_with_end' FROM dag_run WHERE state IN ('running', 'queued') AND end_date IS NOT NULL
UNION ALL SELECT id, 'end_before_start' FROM dag_run WHERE end_date < start_date
UNION ALL SELECT id, 'queued_after_start' FROM dag_run WHERE queued_at > start_date
UNION ALL SELECT id, 'bad_run_id' FROM dag_run WHERE NOT starts_with(run_id, run_type || '__')
"""


def _block_reference_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE b.number IS NULL) AS n_missing,
       count(*) FILTER (WHERE b.number IS NOT NULL AND (x.block_hash IS DISTINCT FROM b.hash
                        OR x.block_timestamp IS DISTINCT FROM b.timestamp)) AS n_mismatch
FROM {table} x LEFT JOIN blocks b ON x.block_number = b.number"""


BLOCK_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    _block_reference_sql(t) for t in ("transactions", "token_transfers", "traces", "contracts", "tokens")
)

INPUT_SCHEMA_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE \"{column}\" IS NULL) AS n_null FROM {table}"
    for table, columns in NOT_NULL_COLUMNS.items()
    for column in columns
)

BLOCK_PARENT_CHECK_SQL = """
SELECT b.number, b.hash, b.parent_hash, p.hash AS stored_parent_hash
FROM blocks b JOIN blocks p ON p.number = b.number - 1
WHERE b.parent_hash IS DISTINCT FROM p.hash
"""
