"""Staged CSV: headerless shards in one folder per window, loaded by position.

Staging text must survive exactly: token symbols hold commas, quotes,
newlines, outer spaces, the empty string (distinct from NULL) and even the
literal ``\\N``.  The options below quote every value, escape quotes by
doubling, keep spaces, fix the record separator to a line feed (so a carriage return
inside a value is kept), write timestamps with microseconds and an offset, and
mark NULL as ``\\N``.  Text made only of backslashes followed by ``N``
gets one more leading backslash on export and loses it on load, so a stored
``\\N`` never reads back as NULL.  Reading uses the declared schema and
multi-line records; nothing is inferred.

Each shard is written by one task, ``maxRecordsPerFile`` bounds its size,
and loads read every shard in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.windows import DateLike, as_date
from ledgerline.sources import files
from ledgerline.session import cut_lineage, stage

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "enforceSchema": "true",
}


def window_folder(table: str, from_date: DateLike, to_date: DateLike) -> str:
    """Staging folder name of a closed window: ``<table>_from_<from>_to_<to>``."""
    return f"{table}_from_{as_date(from_date).isoformat()}_to_{as_date(to_date).isoformat()}"


def since_folder(table_folder: str, start: DateLike) -> str:
    """Staging folder name of a backfill: ``<table_folder>_from_<start>``."""
    return f"{table_folder}_from_{as_date(start).isoformat()}"


# Text that could be taken for the NULL marker: backslashes followed by N.
_MARKER_LIKE = r"^\\+N$"


def _string_columns(schema: T.StructType) -> set[str]:
    return {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}


def encode_text(df: DataFrame) -> DataFrame:
    """Prefix one backslash to text that looks like the NULL marker."""
    strings = _string_columns(df.schema)
    return df.select(
        *[
            F.when(F.col(c).rlike(_MARKER_LIKE), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)).alias(c)
            if c in strings else F.col(c)
            for c in df.columns
        ]
    )


def decode_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Undo :func:`encode_text` on the declared string columns."""
    strings = _string_columns(schema)
    return df.select(
        *[
            F.when(F.col(c).rlike(_MARKER_LIKE), F.substring(F.col(c), 2, 1 << 30)).otherwise(F.col(c)).alias(c)
            if c in strings else F.col(c)
            for c in df.columns
        ]
    )


def export_csv(df: DataFrame, folder: str, *, max_records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as headerless CSV shards, replacing only ``folder`` itself."""
    (
        encode_text(df)
        .write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(folder)
    )


def read_csv(spark: SparkSession, folder: str | list[str], schema: T.StructType, **extra) -> DataFrame:
    """Read shards (a folder, or chosen files) by position with a declared schema.  A line that doesn't fit it fails the read."""
    raw = spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST").options(**extra).csv(folder)
    return decode_text(raw, schema)


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The regular files directly inside ``folder``: name and exact size.

    A single directory listing through the cluster's file system, as Spark's
    own file index does; subfolders are not descended into, and marker files
    such as ``_SUCCESS`` count like any other file.  No file content is read.
    """
    return spark.createDataFrame(files.direct_files(spark, folder), "file_name string, size_bytes bigint")


def load_audit(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame, str]:
    """Parse every shard, keep going past bad ones, and report per shard.

    Returns ``(report, clean_rows, folder)``: the report has a row for every shard, empty
    ones included, with ``file_name``, ``status``
    (``loaded`` or ``failed``), ``n_lines`` (parsed records) and ``n_bad``;
    ``clean_rows`` holds every record of the shards without a bad record,
    ready to append; the caller may remove ``folder``, which they are read from, once they
    are loaded.  The parse runs once and is written, with each record's
    shard name and bad-record flag, to a staging table under the checkpoint
    folder; the report and the clean rows are both read from it, so a lost
    executor never forces a re-parse and both always agree.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(with_corrupt).options(**READ_OPTIONS)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .csv(folder)
        .withColumn("_file", F.col("_metadata.file_name"))
    )
    parsed, parsed_path = stage(decode_text(raw, schema).withColumn("_bad", F.col(CORRUPT).isNotNull()).drop(CORRUPT), "csv-audit")
    counts = parsed.groupBy("_file").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("_bad").alias("n_bad"))
    shards = shard_manifest(spark, folder).where("NOT startswith(file_name, '_') AND NOT startswith(file_name, '.')")
    report = cut_lineage(
        shards.join(counts, F.col("file_name") == F.col("_file"), "left").select(
            "file_name",
            F.when(F.col("n_bad") > 0, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
        ),
        "csv-audit-report",
    )
    bad_files = report.where(F.col("status") == "failed").select(F.col("file_name").alias("_file"))
    clean = parsed.join(bad_files, "_file", "left_anti").select(*[f.name for f in schema.fields])
    return report, clean, parsed_path
