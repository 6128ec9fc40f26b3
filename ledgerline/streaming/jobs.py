"""Structured Streaming versions of the ledger and run-history jobs.

Sources are folders of Parquet files that grow as new files land; each query
keeps its progress in a checkpoint folder, and the Parquet file sink commits
each micro-batch through its own log, so a query stopped at any point and
restarted from its checkpoint neither loses nor repeats rows.  Random row ids
are drawn inside the batch that writes them, so committed ids never change.

* ``ledger``: the four legs as streams, classified in each batch by the newest
  published contract lookup and written by batch and UTC day.
* ``withdrawals``: the withdrawal leg alone.
* ``dedup_token_transfers``: first copy per natural key, compared with what the
  table already holds of the same day.
* ``hourly_transfer_counts``: per-batch partial counts per (hour, token)
  written idempotently by batch id; the hourly result is a read-time
  aggregation over them, so late rows update their own hour whenever they
  come.  Earlier batches are merged from time to time.
* ``run_history``: the newest record of every run, in its end day's partition.
  Keyed state without expiry holds that record and the days the run has ended on, so
  a corrected or reopened run is withdrawn from its old day, whenever that was.
* ``notifications``: recipients and subjects of finished runs as they arrive, once for
  each run and kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.windows import epoch_utc_date, utc_date, utc_hour_start
from ledgerline.operators import ledger as ledger_ops
from ledgerline.operators import notifications as notify_ops
from ledgerline.operators import runs as run_ops
from ledgerline.plans import jobs as run_jobs
from ledgerline.schemas import INPUT_SCHEMAS, LEDGER, RUN_HISTORY
from ledgerline.session import remove_staged, stage
from ledgerline.sources import files, serving
from ledgerline.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one input table with its declared schema.

    ``<root>/<name>.parquet`` may be a folder that new part files land in, or a
    single file (then its folder is watched for that file name only).
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _parquet_sink(df: DataFrame, sink: str, checkpoint: str, partition_by: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def publish_contract_kinds(spark: SparkSession, contracts: DataFrame, lookup: str) -> None:
    """Write the contract lookup of the streaming ledger as a new version under ``lookup``.
    Run it again whenever contracts were added: a running stream takes the newest
    version from its next batch on, and never reads the contract table itself."""
    version = max(files.committed(spark, lookup, "version"), default=-1) + 1
    ledger_ops.contract_kinds(contracts).write.parquet(f"{lookup}/version={version}")


def read_contract_kinds(spark: SparkSession, lookup: str) -> DataFrame:
    """The newest version that :func:`publish_contract_kinds` has written."""
    versions = files.committed(spark, lookup, "version")
    if not versions:
        raise FileNotFoundError(f"no contract lookup has been published under {lookup}")
    return spark.read.schema("_contract string, _n_nft long, _n_plain long").parquet(f"{lookup}/version={versions[-1]}")


def _start_batches(
    rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, mode: str = "append",
) -> StreamingQuery:
    writer = rows.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ledger(
    spark: SparkSession, sources: dict[str, DataFrame], lookup: str, sink: str, checkpoint: str,
    *, available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ledger.  ``sources`` holds streaming frames for
    ``token_transfers``, ``transactions``, ``traces`` and ``blocks``; ``lookup`` is the
    folder of :func:`publish_contract_kinds`.  Each batch has a folder of its own,
    partitioned by UTC day.  A batch that is replayed although its write was committed
    is left as it stands, so its ids stay."""
    everything = F.lit(True)
    rows = (
        ledger_ops.unclassified_leg(sources["token_transfers"])
        .unionByName(ledger_ops.external_leg(sources["transactions"], everything))
        .unionByName(ledger_ops.internal_leg(sources["traces"], everything))
        .unionByName(ledger_ops.withdrawal_leg(sources["blocks"], everything))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{sink}/_batch={batch_id}"
        if files.exists(spark, f"{folder}/_SUCCESS"):
            return
        out = ledger_ops.with_ids(ledger_ops.classify(batch, read_contract_kinds(spark, lookup)))
        out = out.withColumn(serving.DAY, epoch_utc_date("txn_ts"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(serving.DAY).parquet(folder)

    return _start_batches(rows, write_batch, checkpoint, available_now)


def read_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of a streaming ledger sink."""
    return read_batches(spark, sink, LEDGER)


def withdrawals(spark: SparkSession, blocks: DataFrame, sink: str, checkpoint: str, *,
                available_now: bool = True) -> StreamingQuery:
    out = ledger_ops.with_ids(ledger_ops.withdrawal_leg(blocks, F.lit(True)))
    return _parquet_sink(out, sink, checkpoint, None, available_now)


def read_batches(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of a table written batch by batch (an empty frame before the first batch)."""
    if not serving.exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*schema.names)


def _append_new(rows: DataFrame, keys: list[str], day: Column, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append the rows whose key is not in ``sink`` yet, the first of each key.  Nothing
    is ever too late, and no state is kept besides the table itself.  Rows of one key
    always fall on one ``day`` (null where there is none), so a batch is compared only with its
    own days.  Each batch has a folder of its own, which a replay overwrites."""
    layout = T.StructType([rows.schema[k] for k in keys] + [T.StructField("_day", T.DateType()), T.StructField("_batch", T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(keys).withColumn("_day", day)
        if batch_id > 0 and serving.exists(spark, sink):
            written = spark.read.schema(layout).parquet(sink).where(F.col("_batch") < batch_id)
            days = [r["_day"] for r in fresh.select("_day").distinct().collect()]
            written = written.where(F.col("_day").isin(days) | F.col("_day").isNull())
            fresh = fresh.join(written.select(*keys), keys, "left_anti").select(*batch.columns, "_day")
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_day").parquet(f"{sink}/_batch={batch_id}")

    return _start_batches(rows, write_batch, checkpoint, available_now)


def dedup_token_transfers(
    spark: SparkSession, token_transfers: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True,
) -> StreamingQuery:
    """Keep the first row per (transaction_hash, log_index), however late its copies
    come.  Copies of a transfer share its block time."""
    return _append_new(token_transfers, ["transaction_hash", "log_index"], utc_date("block_timestamp"), sink, checkpoint, available_now)


_PARTIAL = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("token_address", T.StringType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def hourly_transfer_counts(
    spark: SparkSession, token_transfers: DataFrame, partials: str, checkpoint: str,
    *, available_now: bool = True, compact_every: int = 100,
) -> StreamingQuery:
    """Write per-batch partial counts per (UTC hour, token) under ``partials``.
    A replayed batch overwrites its own folder, so each batch counts once.  Every
    ``compact_every`` batches, all counts so far are merged."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy(utc_hour_start("block_timestamp").alias("hour_start"), "token_address")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .write.mode("overwrite")
            .parquet(f"{partials}/batches/batch={batch_id}")
        )
        if (batch_id + 1) % compact_every == 0:
            compact_hourly_counts(batch.sparkSession, partials)

    return _start_batches(token_transfers, write_batch, checkpoint, available_now)


def _hourly_partials(spark: SparkSession, partials: str) -> tuple[DataFrame, int, int]:
    """The newest merged counts with those of the batches since, the last batch merged
    and the last batch there is (-1: none)."""
    merged = max(files.committed(spark, f"{partials}/merged", "through"), default=-1)
    later = files.committed(spark, f"{partials}/batches", "batch", after=merged)
    paths = [f"{partials}/merged/through={merged}"] * (merged >= 0) + [f"{partials}/batches/batch={n}" for n in later]
    rows = spark.read.schema(_PARTIAL).parquet(*paths) if paths else spark.createDataFrame([], _PARTIAL)
    return rows, merged, max(later, default=merged)


def compact_hourly_counts(spark: SparkSession, partials: str) -> None:
    """Merge the counts of all batches so far, one row per hour and token.  Readers then
    open the merged counts and later batches only; the files merged stay, and may be
    removed by whatever rule the storage has for old files."""
    rows, merged, last = _hourly_partials(spark, partials)
    if last > merged:
        counts = rows.groupBy("hour_start", "token_address").agg(F.sum("n_rows").alias("n_rows"))
        counts.write.mode("overwrite").parquet(f"{partials}/merged/through={last}")


def read_hourly_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Rows and distinct tokens per UTC hour, combined over every committed batch."""
    return _hourly_partials(spark, partials)[0].groupBy("hour_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.countDistinct("token_address").alias("n_tokens")
    )


def run_history(
    spark: SparkSession, dag_run: DataFrame, dag_tag: DataFrame, project_id: str | None, sink: str, checkpoint: str,
    *, available_now: bool = True,
) -> StreamingQuery:
    """Keep the run-history table at ``sink``, partitioned by end day, current with a stream
    of run records.  Of each run only the record with the newest ``updated_at`` counts, in
    whatever order records come; a run that is not finished by it has no row.

    The state holds one record per run (use the RocksDB state store, which keeps it on
    disk).  A batch reads and rewrites only the days its runs end on or ended on before."""
    others = [c for c in dag_run.columns if c not in ("id", "updated_at", "end_date")]
    runs = dag_run.groupBy("id").agg(
        F.max(F.struct("updated_at", "end_date", *others)).alias("newest"), F.collect_set(utc_date("end_date")).alias("days")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed, changed_path = stage(batch, "runs")
        days = {r[0] for r in changed.select(F.explode("days")).distinct().collect()}  # a date each
        finished = changed.select("id", "newest.*").where(F.col("end_date").isNotNull())
        stays = run_jobs.read_run_history(spark, sink).where(F.col("ds").isin(days)).join(changed, "id", "left_anti")
        rows, path = stage(
            run_ops.history_rows(finished, dag_tag, project_id).withColumn("ds", utc_date("end_date")).unionByName(stays), "run-history"
        )
        run_jobs.write_run_partitions(rows, sink)
        filled = {r[0] for r in rows.select("ds").distinct().collect()}
        serving.clear_partitions(spark, sink, RUN_HISTORY, T.StructField("ds", T.DateType()), days - filled)
        remove_staged(spark, changed_path)
        remove_staged(spark, path)

    return _start_batches(runs, write_batch, checkpoint, available_now, "update")


# Columns of the notification stream's table.
NOTIFICATION = (
    T.StructType().add("id", T.LongType()).add("kind", T.StringType()).add("subject", T.StringType())
    .add("recipients", T.ArrayType(T.StringType())).add("cc", T.ArrayType(T.StringType())).add("sent", T.BooleanType())
)


def notifications(
    spark: SparkSession, dag_run: DataFrame, notify_context: DataFrame, sink: str, checkpoint: str,
    *, available_now: bool = True,
) -> StreamingQuery:
    """Notification subjects and recipients as runs reach a state that has settings.  A
    run first seen as running is notified once it has finished."""
    rows = notify_ops.notification_subjects(dag_run, notify_context)
    return _append_new(rows, ["id", "kind"], F.lit(None).cast("date"), sink, checkpoint, available_now)
