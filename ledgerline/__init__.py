"""ledgerline: Spark jobs for Ethereum transfer data and scheduler run history.

The package enriches transactions with the contracts and tokens of their block,
merges token, native, internal and withdrawal transfers into one ledger, stages
and loads results through CSV shards, relational tables and day-partitioned
Parquet, and turns job-run records into daily exports and notifications.
Every job is a DataFrame plan; see README.md for the map of modules.
"""

__all__ = ["schemas"]
