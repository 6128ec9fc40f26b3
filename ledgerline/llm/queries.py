"""The operators applied to the tables under a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, decontamination, exact_dedup, language, lexical_search, periodic_runs, pii, repeated_spans, sharding, simhash,
    toxicity, training_order, warc,
)
from ledgerline.session import work_dir
from ledgerline.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id in decimal digits, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sha256_text(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, pii.KINDS), sha256_text(places("base")).alias("base_sha256"), places("spans").alias("spans"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.predict(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    path = vocabulary_path()
    return bpe.decode(bpe.encode(table(spark, root, "documents"), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256_text(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256_text(F.col("text")).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", sha256_text(F.array_join("items", ",")).alias("items_sha256"), "contaminated"
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    found = exact_dedup.exact_groups(table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four fifths of the documents."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.learn(docs.where(~held_out), table(spark, root, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC records into ZIP packages, and what reading those gives back."""
    manifest = warc.write_packages(table(spark, root, "pages"), work_dir(spark, "archives"))
    return warc.read_packages(spark, manifest, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, packed into sequences, written in training order and read back."""
    path, folder = vocabulary_path(), work_dir(spark, "training-order")
    encoded = bpe.encode(table(spark, root, "documents"), path)
    training_order.write_shards(encoded, folder, key="training", end_token=bpe.load_vocabulary(path)["special"]["<|endoftext|>"])
    return training_order.read_shards(spark, folder).select(
        "place", "doc_id", "start", "n_tokens", F.sha2("tokens", 256).alias("tokens_sha256")
    )


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    found = repeated_spans.remove_repeated(table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def periodic_text(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and a digest of the text without them."""
    found = periodic_runs.find(docs)
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        sha256_text(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"), sha256_text(F.col("collapsed")).alias("collapsed_sha256"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight, by its id alone, and its shard once there are nine."""
    dealt = sharding.deal(table(spark, root, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
