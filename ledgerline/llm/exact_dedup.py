"""Exact deduplication with keyed streaming state.

Every document passes a Structured Streaming query once, as a narrow record of its
digest, id and the file it came from.  The state, kept on disk by RocksDB, never
expires: per digest it holds the number of documents, the id that stays and where
that document's content lies.  Copies are combined before the shuffle, so a text that
makes up a third of the corpus reaches its state as one record per input partition.

A digest hit is only a candidate.  The whole texts behind it are compared byte for
byte, and documents whose texts differ in spite of equal digests are grouped by text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, read_documents, session_conf, staged, without
from ledgerline.session import stage, work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, records: DataFrame, updates: str, checkpoint: str) -> None:
    """Run the keyed state over a stream of ``(doc_id, digest, locator)`` until its
    input is used up, appending changed groups to the folder ``updates``.  Run again
    with the same ``checkpoint``, it goes on with the state it had: later documents
    are matched against all earlier ones."""
    groups = records.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("keeper")
    )
    with session_conf(
        spark,
        spark__sql__streaming__stateStore__providerClass=ROCKSDB,
        # An open store holds at least 4 MB of disk; each is used once or twice in a run, so it is closed after each commit.
        spark__sql__streaming__stateStore__unloadOnCommit="true",
        spark__sql__streaming__stateStore__rocksdb__boundedMemoryUsage="true",
        spark__sql__streaming__stateStore__rocksdb__maxMemoryUsageMB="256",
    ):
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(updates))
            .start()
        )
        query.awaitTermination()


def read_state(spark: SparkSession, updates: str) -> DataFrame:
    """The present group of each digest.  Groups only grow, so the latest update is the
    largest, and a batch that was written twice does no harm."""
    schema = "digest string, group_size long, keeper struct<doc_id: bigint, locator: string>"
    latest = spark.read.schema(schema).parquet(updates).groupBy("digest").agg(
        F.max(F.struct("group_size", "keeper")).alias("g")
    )
    return latest.select(
        "digest", "g.group_size", F.col("g.keeper.doc_id").alias("keep_id"), F.col("g.keeper.locator").alias("locator")
    )


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``digest`` and ``locator`` (the file that holds the document that stays).

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty.  The largest id of a group stays.  Rows that repeat an id with an equal
    text are all in its group and all marked ``kept``.  A null id stays only if its
    group has no other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"), ascii_lower(F.coalesce(docs[text_col], F.lit(""))).alias("text"),
        F.input_file_name().alias("locator"),
    )
    records, folder = stage(texts.select("doc_id", digest(F.col("text")).alias("digest"), "locator"), "digests")
    base = work_dir(spark, "exact-dedup")
    update_state(spark, spark.readStream.schema(records.schema).parquet(folder), f"{base}/groups", f"{base}/state")
    if not records.head(1):
        return records.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                              F.lit(True).alias("kept"), "digest", "locator")
    groups = staged(read_state(spark, f"{base}/groups"), "digest-groups")

    # Full bytes: a group is one text exactly if its least and its greatest text are the same.
    hits = staged(records.join(groups.where("group_size > 1"), "digest", "left_semi").select("doc_id").distinct(), "hits")
    suspects = texts.join(hits, texts["doc_id"].eqNullSafe(hits["doc_id"]), "left_semi").withColumn("digest", digest(F.col("text")))
    collided = staged(
        suspects.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b").select("digest"),
        "collided",
    )
    marked = records.drop("locator").join(groups, "digest")
    if collided.head(1):
        apart = suspects.join(collided, "digest", "left_semi")
        by_text = apart.groupBy("digest", "text").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("k")
        )
        again = apart.select("doc_id", "digest", "text").join(by_text, ["digest", "text"]).select(
            "digest", "doc_id", "group_size", F.col("k.doc_id").alias("keep_id"), F.col("k.locator").alias("locator")
        )
        marked = marked.join(collided, "digest", "left_anti").unionByName(again)
    return marked.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest", "locator"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts and all its columns.  If the
    id that stays is itself repeated with one text, any one of its rows stays."""
    groups = staged(exact_groups(docs, id_col, text_col), "exact-groups")
    kept = without(docs, groups.where("NOT kept").select("doc_id"), id_col)
    repeated = staged(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.head(1):
        return kept
    of_repeated = kept[id_col].eqNullSafe(repeated["doc_id"])
    return kept.join(repeated, of_repeated, "left_anti").unionByName(
        kept.join(repeated, of_repeated, "left_semi").dropDuplicates([id_col, text_col])
    )
