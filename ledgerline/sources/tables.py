"""Declared-schema scans of the input tables.

A table root is a folder holding one ``<name>.parquet`` entry (a file or a
folder of part files) per table.  Every scan uses the declared schema from
:mod:`ledgerline.schemas`; a column missing from the files or stored with
another type fails the read instead of turning silently into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """Stored columns do not match the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _comparable(dt: T.DataType) -> T.DataType:
    # Parquet may mark nested fields non-nullable; nullability is not part of the check.
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _comparable(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_comparable(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_comparable(dt.keyType), _comparable(dt.valueType))
    return dt


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail when a declared column is missing or has another type in storage."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif _comparable(have[field.name]) != _comparable(field.dataType):
            problems.append(
                f"{field.name}: stored {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, *, verify: bool = True) -> DataFrame:
    """Scan one input table with its declared schema.

    With ``verify`` the table is opened once: its footer schema is compared
    with the declaration (file metadata only, never rows) and the declared
    columns are projected in declared order, so filters and (nested) column
    pruning still reach the scan.  The table's files are listed once, not twice.
    """
    declared = INPUT_SCHEMAS[name]
    path = table_path(root, name)
    if not verify:
        return spark.read.schema(declared).parquet(path)
    stored = spark.read.parquet(path)
    check_schema(name, stored.schema, declared)
    # The check guarantees equal types up to nullability, so columns pass through
    # unchanged (a cast on nested data would hide it from nested-field pruning).
    return stored.select(*[stored[f.name] for f in declared.fields])


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).transactions``."""

    def __init__(self, spark: SparkSession, root: str, *, verify: bool = True):
        self.spark = spark
        self.root = root
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, verify=self.verify)
        return self._cache[name]
