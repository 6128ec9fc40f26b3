"""End-to-end jobs: staged loads, window refreshes, ledger loads, copies and exports.

Every job reads its inputs from a table root (see :mod:`ledgerline.sources.tables`),
builds one DataFrame plan and writes it to a target passed in by the caller.
Staging and lineage cuts go to fresh folders under ``spark.checkpoint.dir``.
Nothing is collected to the driver except per-shard or per-profile reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.windows import DateLike, as_date, day_bounds, days_between, in_days, since
from ledgerline.operators import compare
from ledgerline.operators import enrich as enrich_ops
from ledgerline.operators import ledger as ledger_ops
from ledgerline.operators import runs as run_ops
from ledgerline.schemas import ENRICHED, RUN_HISTORY
from ledgerline.session import cut_lineage, remove_staged, stage, use_utc
from ledgerline.sources import serving, staging
from ledgerline.sources.parts import PartTable
from ledgerline.sources.tables import Tables


# ---------------------------------------------------------------- enrichment loads


@dataclass
class LoadResult:
    """What a staged load did: the staging folder and the per-shard report."""

    folder: str
    shards: DataFrame
    report: DataFrame


def _stage_and_load(spark: SparkSession, enriched: DataFrame, folder: str, target) -> LoadResult:
    staging.export_csv(enriched, folder)
    shards = staging.shard_manifest(spark, folder)
    report, clean, parsed = staging.load_audit(spark, folder, ENRICHED)
    target.write(clean, "append")
    remove_staged(spark, parsed)
    return LoadResult(folder, shards, report)


def staged_load(
    spark: SparkSession, tables_root: str, stage_root: str, target, importtable: str,
    from_date: DateLike = "2018-01-01", to_date: DateLike = "2100-01-01",
) -> LoadResult:
    """Enrich a day window (left token join), replace that window's staging folder
    with headerless CSV shards, then append every clean shard to ``target``.
    Shards that fail to parse are reported by name and skipped whole."""
    use_utc(spark)
    t = Tables(spark, tables_root)
    enriched = enrich_ops.enrich(
        t.transactions, t.contracts, t.tokens, in_days("block_timestamp", from_date, to_date), "left"
    )
    folder = f"{stage_root.rstrip('/')}/{staging.window_folder(importtable, from_date, to_date)}"
    return _stage_and_load(spark, enriched, folder, target)


def backfill_load(
    spark: SparkSession, tables_root: str, stage_root: str, target, table_folder: str, query_date: DateLike,
) -> LoadResult:
    """Backfill: enrich everything since ``query_date``, stage to
    ``<table_folder>_from_<query_date>`` (that folder only) and append."""
    use_utc(spark)
    t = Tables(spark, tables_root)
    enriched = enrich_ops.enrich(t.transactions, t.contracts, t.tokens, since("block_timestamp", query_date), "left")
    folder = f"{stage_root.rstrip('/')}/{staging.since_folder(table_folder, query_date)}"
    return _stage_and_load(spark, enriched, folder, target)


def window_refresh(
    spark: SparkSession, tables_root: str, target, from_date: DateLike, to_date: DateLike,
) -> None:
    """Replace a day window of ``target`` with freshly enriched rows (inner token join).

    The new rows are computed and staged first, so a failed read never reaches
    the target; then the window is swapped (rows outside it are untouched and
    NULL-dated rows stay).  Running it again gives the same target.  The
    target's day column is its filter column (``txn_ts`` by default).
    """
    use_utc(spark)
    t = Tables(spark, tables_root)
    fresh = enrich_ops.enrich(
        t.transactions, t.contracts, t.tokens, in_days("block_timestamp", from_date, to_date), "inner"
    )
    staged, path = stage(fresh, "window-refresh")
    target.replace_days(staged, days_between(from_date, to_date))
    remove_staged(spark, path)


# ---------------------------------------------------------------- ledger loads


def ledger_for_days(spark: SparkSession, tables_root: str, from_date: DateLike, to_date: DateLike) -> DataFrame:
    """The ledger (with fresh ids, not yet persisted) for a closed range of UTC days."""
    use_utc(spark)
    t = Tables(spark, tables_root)
    return ledger_ops.ledger(
        t.token_transfers, t.contracts, t.transactions, t.traces, t.blocks,
        lambda ts: in_days(ts, from_date, to_date),
    )


def ledger_legs_for_days(spark: SparkSession, tables_root: str, from_date: DateLike, to_date: DateLike) -> DataFrame:
    """The ledger rows without ids, for reports that do not need them."""
    use_utc(spark)
    t = Tables(spark, tables_root)
    return ledger_ops.ledger_legs(
        t.token_transfers, t.contracts, t.transactions, t.traces, t.blocks,
        lambda ts: in_days(ts, from_date, to_date),
    )


def append_ledger(spark: SparkSession, tables_root: str, target, day: DateLike) -> int:
    """Build one day's ledger and append it to ``target`` in one write; ids are drawn
    inside the writing tasks, so the committed rows keep them.  Returns the rows
    written."""
    return copy_table(ledger_for_days(spark, tables_root, day, day), target, "append")


def replace_ledger_day(spark: SparkSession, tables_root: str, target, day: DateLike) -> int:
    """Re-runnable ledger load: stage the day's ledger, then swap that day's rows
    of ``target`` in one step.  A re-run or a restart after a stop leaves the
    day's rows exactly once; other days never change.  Returns the day's rows."""
    staged, path = stage(ledger_for_days(spark, tables_root, day, day), "ledger-day")
    target.replace_days(staged, [day])
    written = staged.count()
    remove_staged(spark, path)
    return written


# ---------------------------------------------------------------- copies


def copy_table(df: DataFrame, target, mode: str = "append") -> int:
    """Write ``df`` to ``target`` and return the rows actually written."""
    obs = Observation("copy")
    target.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), mode)
    return int(obs.get["rows"])


def balances_snapshot(spark: SparkSession, tables_root: str, target, mode: str = "append") -> int:
    """Copy the whole balances table, unchanged, into ``target`` (append by default)."""
    return copy_table(Tables(spark, tables_root).balances, target, mode)


class ProfileFailed(RuntimeError):
    """A copy profile failed; the original error is chained."""


def run_query(spark: SparkSession, tables_root: str, query: str, args: dict | None = None) -> DataFrame:
    """The whole result of any Spark SQL query over the input tables.  The query names
    tables in braces (``SELECT * FROM {balances} WHERE eth_balance > :least``), and only
    those are opened; ``args`` holds the values of its ``:name`` parameters."""
    use_utc(spark)
    t = Tables(spark, tables_root)
    named = {name for _, name, _, _ in Formatter().parse(query) if name}
    return spark.sql(query, args=args or {}, **{name: getattr(t, name) for name in named})


def profile_copy(
    spark: SparkSession, tables_root: str, profiles: Sequence[tuple[str | Callable[[], DataFrame], str]], target_for,
    *, args: dict | None = None, parallel: int = 2,
) -> DataFrame:
    """Run (source, target table) copy profiles.

    A source is a query for :func:`run_query` or a function that returns a DataFrame.
    Its whole result is appended to ``target_for(name)``.  Up to ``parallel`` profiles
    run at once, each as its own distributed Spark job submitted from a driver thread.
    Returns one row per profile with the rows actually written.  A failing
    profile fails the job, naming it, after the others have finished.
    """
    def run(profile) -> tuple[str, int]:
        source, table = profile
        rows = run_query(spark, tables_root, source, args) if isinstance(source, str) else source()
        return table, copy_table(rows, target_for(table))

    counts, failures = [], []
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [(profile[1], pool.submit(run, profile)) for profile in profiles]
        for table, future in futures:
            try:
                counts.append(future.result())
            except Exception as exc:
                failures.append((table, exc))
    if failures:
        table, exc = failures[0]
        names = ", ".join(repr(name) for name, _ in failures)
        raise ProfileFailed(f"copy profile for target {names} failed: {exc}") from exc
    return spark.createDataFrame(counts, "target_table string, rows_copied bigint")


# ---------------------------------------------------------------- copies kept up to date


def _differing_parts(source: DataFrame, copy: PartTable) -> list[int]:
    """The parts of ``copy`` that differ from ``source``: a number per part at most."""
    return [r["group"] for r in compare.differing_groups(source, copy.read(), copy.rule, copy.schema.names).collect()]


def sync_by_key(source: DataFrame, copy: PartTable, key: list[str]) -> DataFrame:
    """Make ``copy`` equal ``source``, in which each key occurs once, and return the changes
    (see :func:`compare.keyed_changes`).

    Parts that agree are neither shuffled nor rewritten.  The report is written before the
    copy changes; after a failure a further run finds and reports what is still to do."""
    parts = _differing_parts(source, copy)
    fresh = source.where(copy.rule.isin(*parts))
    changes = cut_lineage(compare.keyed_changes(fresh, copy.read(parts), key), "changes")
    copy.replace(fresh, parts)
    return changes


def balances_sync(spark: SparkSession, tables_root: str, copy: PartTable) -> DataFrame:
    """Bring a serving copy of the balances up to date and report every change: ``address``,
    ``change``, ``old_balance`` and ``new_balance``."""
    use_utc(spark)
    return sync_by_key(Tables(spark, tables_root).balances, copy, ["address"]).withColumnsRenamed(
        {"old_eth_balance": "old_balance", "new_eth_balance": "new_balance"}
    )


def repair_copy(source: DataFrame, copy: PartTable, by: str) -> DataFrame:
    """Prove that ``copy`` holds the rows of ``source``, each as often, or repair it.  Returns
    the values of ``by`` where they differed, with the rows missing and in surplus.

    Parts of the copy are compared first, then the values of ``by`` within those that differ,
    and only the rows of differing values in full.  Of a part with a difference, the rows
    that agree are written back as the copy has them."""
    parts = _differing_parts(source, copy)
    held = copy.read(parts)
    within = source.where(copy.rule.isin(*parts))
    values = cut_lineage(compare.differing_groups(within, held, F.col(by), copy.schema.names), "differing")
    chosen = lambda df, how: df.join(values, df[by].eqNullSafe(values["group"]), how)
    report = cut_lineage(
        compare.bag_difference(chosen(within, "left_semi"), chosen(held, "left_semi"), by), "difference"
    )
    repaired, path = stage(chosen(held, "left_anti").unionByName(chosen(within, "left_semi")), "repaired")
    copy.replace(repaired, parts)
    remove_staged(copy.spark, path)
    return report


# ---------------------------------------------------------------- run history


def export_run_history(
    spark: SparkSession, tables_root: str, target_path: str, ds: DateLike, project_id: str | None,
) -> int:
    """Write one day's run history into partition ``ds`` of ``target_path``.

    Only that partition is replaced.  With no runs that day nothing is written
    and an existing partition stays.  The rows are staged once (configs are
    decoded once) and the staging copy is removed afterwards.  Returns the
    rows written.
    """
    t = Tables(spark, tables_root)
    return export_run_history_from(spark, t.dag_run, t.dag_tag, target_path, ds, project_id)


def export_run_history_from(
    spark: SparkSession, dag_run: DataFrame, dag_tag: DataFrame, target_path: str, ds: DateLike,
    project_id: str | None,
) -> int:
    """:func:`export_run_history` over run and tag frames from any source, such as
    a JDBC scan of the scheduler's database (the day filter reaches the database
    as a pushed predicate)."""
    use_utc(spark)
    rows, path = stage(run_ops.run_history(dag_run, dag_tag, ds, project_id), "run-history")
    written = rows.count()
    if written:
        write_run_partitions(rows.withColumn("ds", F.lit(_iso(ds)).cast("date")), target_path)
    remove_staged(spark, path)
    return written


def export_run_history_range(
    spark: SparkSession, tables_root: str, target_path: str, start_ds: DateLike, end_ds: DateLike,
    project_id: str | None,
) -> int:
    """Backfill: run history of every day in a closed range in one job.  Each day
    with runs has its partition replaced; run-less days keep theirs.  Returns
    the rows written."""
    use_utc(spark)
    t = Tables(spark, tables_root)
    rows, path = stage(run_ops.run_history_range(t.dag_run, t.dag_tag, start_ds, end_ds, project_id), "run-history")
    written = rows.count()
    write_run_partitions(rows, target_path)
    remove_staged(spark, path)
    return written


def write_run_partitions(rows: DataFrame, target_path: str) -> None:
    """Dynamic partition overwrite by ``ds``: days present in ``rows`` are replaced,
    all other partitions are left alone (an empty frame changes nothing)."""
    (
        rows.select(*[f.name for f in RUN_HISTORY.fields], "ds")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds")
        .parquet(target_path)
    )


def read_run_history(spark: SparkSession, target_path: str) -> DataFrame:
    """The run-history table with its ``ds`` partition column; empty if nothing was exported yet."""
    schema = T.StructType(list(RUN_HISTORY.fields) + [T.StructField("ds", T.DateType())])
    if not serving.exists(spark, target_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target_path)


def _iso(d: DateLike) -> str:
    return as_date(d).isoformat()


def jsonl_export(rows: DataFrame, folder: str) -> None:
    """Write run-history rows as JSON lines: nulls kept, ISO-8601 UTC times with
    microseconds, ``conf`` nested as an object."""
    obj = F.struct(
        *[
            (F.parse_json(F.col(c)) if c == "conf" else F.col(c)).alias(c)
            for c in [f.name for f in RUN_HISTORY.fields]
        ]
    )
    (
        rows.select(
            F.to_json(
                obj,
                {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
            ).alias("value")
        )
        .write.mode("overwrite")
        .text(folder)
    )
