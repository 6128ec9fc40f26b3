"""Declared schemas of the input tables and column orders of the outputs.

Inputs are always read with these types; nothing is inferred.  The output
column lists fix the order, which matters because staged CSV is loaded by
position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_WITHDRAWAL = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("validator_index", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)

WEI = T.DecimalType(38, 0)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "blocks": T.StructType(
        [
            T.StructField("number", T.LongType()),
            T.StructField("hash", T.StringType()),
            T.StructField("parent_hash", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("miner", T.StringType()),
            T.StructField("transaction_count", T.LongType()),
            T.StructField("gas_used", T.LongType()),
            T.StructField("base_fee_per_gas", T.LongType()),
            T.StructField("withdrawals", T.ArrayType(_WITHDRAWAL)),
        ]
    ),
    "transactions": T.StructType(
        [
            T.StructField("hash", T.StringType()),
            T.StructField("nonce", T.LongType()),
            T.StructField("transaction_index", T.LongType()),
            T.StructField("from_address", T.StringType()),
            T.StructField("to_address", T.StringType()),
            T.StructField("value", WEI),
            T.StructField("gas", T.LongType()),
            T.StructField("gas_price", T.LongType()),
            T.StructField("input", T.StringType()),
            T.StructField("receipt_status", T.LongType()),
            T.StructField("transaction_type", T.LongType()),
            T.StructField("block_timestamp", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
        ]
    ),
    "token_transfers": T.StructType(
        [
            T.StructField("token_address", T.StringType()),
            T.StructField("from_address", T.StringType()),
            T.StructField("to_address", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("transaction_hash", T.StringType()),
            T.StructField("log_index", T.LongType()),
            T.StructField("block_timestamp", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
        ]
    ),
    "traces": T.StructType(
        [
            T.StructField("transaction_hash", T.StringType()),
            T.StructField("transaction_index", T.LongType()),
            T.StructField("from_address", T.StringType()),
            T.StructField("to_address", T.StringType()),
            T.StructField("value", WEI),
            T.StructField("input", T.StringType()),
            T.StructField("trace_type", T.StringType()),
            T.StructField("call_type", T.StringType()),
            T.StructField("trace_address", T.StringType()),
            T.StructField("subtraces", T.LongType()),
            T.StructField("error", T.StringType()),
            T.StructField("status", T.LongType()),
            T.StructField("gas_used", T.LongType()),
            T.StructField("block_timestamp", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
        ]
    ),
    "contracts": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("bytecode", T.StringType()),
            T.StructField("function_sighashes", T.ArrayType(T.StringType())),
            T.StructField("is_erc20", T.BooleanType()),
            T.StructField("is_erc721", T.BooleanType()),
            T.StructField("block_timestamp", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
        ]
    ),
    "tokens": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("decimals", T.StringType()),
            T.StructField("total_supply", T.StringType()),
            T.StructField("block_timestamp", T.TimestampType()),
            T.StructField("block_number", T.LongType()),
            T.StructField("block_hash", T.StringType()),
        ]
    ),
    "balances": T.StructType(
        [
            T.StructField("address", T.StringType()),
            T.StructField("eth_balance", WEI),
        ]
    ),
    "dag_run": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("dag_id", T.StringType()),
            T.StructField("queued_at", T.TimestampType()),
            T.StructField("execution_date", T.TimestampType()),
            T.StructField("start_date", T.TimestampType()),
            T.StructField("end_date", T.TimestampType()),
            T.StructField("state", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("external_trigger", T.BooleanType()),
            T.StructField("run_type", T.StringType()),
            T.StructField("data_interval_start", T.TimestampType()),
            T.StructField("data_interval_end", T.TimestampType()),
            T.StructField("updated_at", T.TimestampType()),
            T.StructField("conf", T.BinaryType()),
        ]
    ),
    "dag_tag": T.StructType(
        [
            T.StructField("dag_id", T.StringType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "notify_context": T.StructType(
        [
            T.StructField("dag_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("is_email_active", T.BooleanType()),
            T.StructField("email", T.ArrayType(T.StringType())),
            T.StructField("email_cc", T.ArrayType(T.StringType())),
            T.StructField("email_subject_prefix", T.StringType()),
            T.StructField("email_subject", T.StringType()),
            T.StructField("email_message", T.StringType()),
            T.StructField("sla_priority", T.StringType()),
            T.StructField("support_analyst", T.StringType()),
            T.StructField("country_region", T.StringType()),
            T.StructField("banner", T.StringType()),
            T.StructField("country_banner", T.StringType()),
            T.StructField("instructions", T.StringType()),
        ]
    ),
    "run_alert": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("sla_missed", T.BooleanType()),
            T.StructField("exception", T.StringType()),
            T.StructField("root_dag_id", T.StringType()),
            T.StructField("country_region", T.StringType()),
            T.StructField("banner", T.StringType()),
        ]
    ),
}

# Columns each table documents as never NULL (checked by input_schema_validation).
NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "blocks": ["base_fee_per_gas", "gas_used", "hash", "miner", "number", "parent_hash",
               "timestamp", "transaction_count"],
    "transactions": ["block_hash", "block_number", "block_timestamp", "from_address", "gas",
                     "gas_price", "hash", "input", "nonce", "receipt_status",
                     "transaction_index", "value"],
    "token_transfers": ["block_hash", "block_number", "block_timestamp", "from_address",
                        "log_index", "to_address", "token_address", "transaction_hash"],
    "traces": ["block_hash", "block_number", "block_timestamp", "gas_used", "input", "status",
               "subtraces", "trace_type", "transaction_hash", "transaction_index", "value"],
    "contracts": ["address", "block_hash", "block_number", "block_timestamp", "bytecode",
                  "function_sighashes"],
    "tokens": ["address", "block_hash", "block_number", "block_timestamp", "name"],
    "balances": ["address", "eth_balance"],
    "dag_run": ["dag_id", "execution_date", "external_trigger", "id", "run_id", "run_type",
                "state", "updated_at"],
    "dag_tag": ["dag_id", "name"],
    "notify_context": ["dag_id", "email", "kind", "support_analyst"],
}

# The enriched-transaction output, in staging order.
ENRICHED = T.StructType(
    [
        T.StructField("txn_hash", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("transfer_type", T.LongType()),
        T.StructField("ref_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("quantity", WEI),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("token_id", T.StringType()),
        T.StructField("operator_address", T.StringType()),
        T.StructField("update_time", T.LongType()),
    ]
)

# The unified transfer ledger, in table order.
LEDGER = T.StructType(
    [
        T.StructField("txn_hash", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("transfer_type", T.LongType()),
        T.StructField("ref_index", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("txn_ts", T.LongType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("token_id", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("operator_address", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)

RUN_COLUMNS = [f.name for f in INPUT_SCHEMAS["dag_run"].fields]

# Run history: the run columns with conf as JSON text, then tags and project id.
RUN_HISTORY = T.StructType(
    [f if f.name != "conf" else T.StructField("conf", T.StringType())
     for f in INPUT_SCHEMAS["dag_run"].fields]
    + [T.StructField("tags", T.StringType()), T.StructField("project_id", T.StringType())]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
