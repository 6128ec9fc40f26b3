"""CSV staging fidelity, shard audit and manifest, and file serving-table semantics."""

import datetime as dt
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import bag, frame, ts
from ledgerline.schemas import ENRICHED, INPUT_SCHEMAS
from ledgerline.sources import serving, staging
from ledgerline.sources.targets import ParquetTable

# Symbol and name texts that stress CSV staging, made up for the test.
ODD_TEXT = [None, "", " pad ", "a,b", 'q"uote', "new\nline", "\\N", "\\\\N", "emoji \U0001F600", "cr\r\nx",
            '"', "\\", "x" * 500]


def test_csv_round_trip_keeps_every_text(spark, scratch):
    rows = [{"address": f"0x{i}", "symbol": s, "name": s, "block_number": i,
             "block_timestamp": ts("2024-03-01 01:02:03.456789")} for i, s in enumerate(ODD_TEXT)]
    df = frame(spark, "tokens", rows)
    staging.export_csv(df, scratch)
    back = staging.read_csv(spark, scratch, INPUT_SCHEMAS["tokens"])
    assert bag(back.collect()) == bag(df.collect())


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_audit_reports_a_bad_shard_and_loads_the_rest(spark, scratch):
    good = spark.createDataFrame([], ENRICHED).unionByName(
        spark.createDataFrame(
            [("0xa", "0xb", 1, 0, 5, "f", "t", "c", None, dt.datetime(2024, 3, 4, 1), "S", "0xb", 1)], ENRICHED
        )
    )
    folder = f"{scratch}/stage"
    staging.export_csv(good, folder)
    # Lines with a non-numeric block number, made up for the test.
    _write_text(f"{folder}/bad.csv", '"0xz","0xb","1","0","NaB","f","t","c","1","2024-03-04T00:00:00.000000Z","S","0xb","0"\n')
    report, clean, _ = staging.load_audit(spark, folder, ENRICHED)
    rows = {r.file_name: r for r in report.collect()}
    assert rows["bad.csv"].status == "failed" and rows["bad.csv"].n_bad == rows["bad.csv"].n_lines == 1
    assert all(r.status == "loaded" and r.n_bad == 0 for name, r in rows.items() if name != "bad.csv")
    assert [r.txn_hash for r in clean.collect()] == ["0xa"]


def test_manifest_lists_direct_files_only(spark, scratch):
    os.makedirs(f"{scratch}/sub")
    _write_text(f"{scratch}/a.csv", "12345")
    _write_text(f"{scratch}/sub/b.csv", "1")
    got = {(r.file_name, r.size_bytes) for r in staging.shard_manifest(spark, scratch).collect()}
    assert got == {("a.csv", 5)}
    _write_text(f"{scratch}/_SUCCESS", "")
    assert ("_SUCCESS", 0) in {(r.file_name, r.size_bytes) for r in staging.shard_manifest(spark, scratch).collect()}


def test_reexport_replaces_only_its_own_folder(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    window = f"{scratch}/{staging.window_folder('t', '2024-03-04', '2024-03-05')}"
    backfill = f"{scratch}/{staging.since_folder('t', '2024-03-04')}"
    staging.export_csv(df, backfill)
    staging.export_csv(df, window)
    staging.export_csv(df, window)
    schema = "x int"
    assert spark.read.schema(schema).csv(window).count() == 1
    assert spark.read.schema(schema).csv(backfill).count() == 1


def _enriched(spark, rows):
    return spark.createDataFrame(
        [(h, "0xb", 1, 0, 5, "f", "t", "c", None, t, "S", "0xb", 1) for h, t in rows], ENRICHED
    )


def test_replace_days_twice_and_empty_source(spark, scratch):
    target = ParquetTable(spark, scratch, ENRICHED, day_column="txn_ts")
    old = _enriched(spark, [("keep-before", ts("2024-03-03 12:00:00")), ("in-1", ts("2024-03-04 00:00:00")),
                            ("in-2", ts("2024-03-05 23:59:59.999999")), ("keep-after", ts("2024-03-06 00:00:00")),
                            ("keep-null", None)])
    target.write(old)
    fresh = _enriched(spark, [("new", ts("2024-03-05 12:00:00"))])
    target.replace_days(fresh, ["2024-03-04", "2024-03-05"])
    target.replace_days(fresh, ["2024-03-04", "2024-03-05"])
    assert sorted(r.txn_hash for r in target.read().collect()) == ["keep-after", "keep-before", "keep-null", "new"]
    target.replace_days(fresh.where(F.lit(False)), ["2024-03-04", "2024-03-05"])
    assert sorted(r.txn_hash for r in target.read().collect()) == ["keep-after", "keep-before", "keep-null"]


def test_delete_days_keeps_null_dates(spark, scratch):
    target = ParquetTable(spark, scratch, ENRICHED, day_column="txn_ts")
    target.write(_enriched(spark, [("a", ts("2024-03-04 05:00:00")), ("b", None), ("c", ts("2024-03-07 05:00:00"))]))
    target.delete_days(["2024-03-04", "2024-03-05"], "txn_ts")
    assert sorted(r.txn_hash for r in target.read().collect()) == ["b", "c"]


def test_append_replace_fail_modes(spark, scratch):
    target = ParquetTable(spark, scratch, INPUT_SCHEMAS["balances"])
    df = frame(spark, "balances", [{"address": "0x1", "eth_balance": 0}, {"address": "0x2", "eth_balance": 10**30}])
    target.write(df)
    target.write(df)
    assert target.read().count() == 4
    target.write(df, "replace")
    assert bag(target.read().collect()) == bag(df.collect())
    try:
        target.write(df, "fail")
        raise AssertionError("fail mode wrote into an existing target")
    except FileExistsError:
        pass
    assert target.read().count() == 2


def test_serving_read_of_missing_table_is_empty(spark, scratch):
    assert serving.read(spark, f"{scratch}/none", ENRICHED).count() == 0


def test_delete_by_another_column_rewrites_the_table(spark, scratch):
    from ledgerline.schemas import LEDGER

    target = ParquetTable(spark, scratch, INPUT_SCHEMAS["balances"])
    target.write(frame(spark, "balances", [{"address": "0x1", "eth_balance": 1}]))
    ledger_target = ParquetTable(spark, scratch + "-ledger", LEDGER)
    day = int(ts("2024-03-04 10:00:00").timestamp())
    rows = spark.createDataFrame(
        [("a", "b", 1, 0, 1, day, "c", "f", "t", "0", 1.0, "o", "i1"),
         ("a", "b", 1, 0, 1, day + 86400, "c", "f", "t", "0", 1.0, "o", "i2"),
         ("a", "b", 1, 0, 1, None, "c", "f", "t", "0", 1.0, "o", "i3")], LEDGER)
    ledger_target.write(rows)
    ledger_target.delete_days(["2024-03-04"], "txn_ts")
    assert sorted(r.id for r in ledger_target.read().collect()) == ["i2", "i3"]


def test_gathered_days_have_few_files_and_a_large_day_is_split(spark, scratch):
    rows = _enriched(spark, [(f"h{i}", ts(f"2024-03-0{1 + i % 3} 0{i % 9}:00:00")) for i in range(60)])
    target = ParquetTable(spark, scratch, ENRICHED, day_column="txn_ts", gather_days=True)
    target.write(rows.repartition(12))
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        assert len([f for f in os.listdir(f"{scratch}/day={day}") if f.endswith(".parquet")]) == 1
    assert bag(target.read().collect()) == bag(rows.collect())
    large = rows.crossJoin(spark.range(2000).withColumnRenamed("id", "_n")).drop("_n").withColumn("txn_ts", F.lit(ts("2024-03-09 01:00:00")))
    with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"):
        target.write(large.repartition(12))
    assert len([f for f in os.listdir(f"{scratch}/day=2024-03-09") if f.endswith(".parquet")]) > 4


@contextmanager
def session_conf(spark, name, value):
    old = spark.conf.get(name, None)
    spark.conf.set(name, value)
    yield
    spark.conf.unset(name) if old is None else spark.conf.set(name, old)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_drops_old_days_under_either_session_setting(spark, scratch, mode):
    target = ParquetTable(spark, scratch, ENRICHED, day_column="txn_ts")
    target.write(_enriched(spark, [("old", ts("2024-03-01 00:00:00"))]))
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", mode):
        target.write(_enriched(spark, [("new", ts("2024-03-02 00:00:00"))]), "replace")
    assert [r[0] for r in target.read().select(ENRICHED.names[0]).collect()] == ["new"]


def test_empty_shard_is_reported_and_a_malformed_line_fails_a_bulk_load(spark, scratch):
    schema = T.StructType.fromDDL("a bigint, b string")
    os.makedirs(scratch)
    for name, text in (("empty.csv", ""), ("good.csv", '"1","x"\n'), ("bad.csv", '"one","x"\n')):  # made up for the test
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    report, clean, _ = staging.load_audit(spark, scratch, schema)
    assert sorted(map(tuple, report.collect())) == [("bad.csv", "failed", 1, 1), ("empty.csv", "loaded", 0, 0), ("good.csv", "loaded", 1, 0)]
    assert [tuple(r) for r in clean.collect()] == [(1, "x")]
    with pytest.raises(Exception, match="MALFORMED"):
        staging.read_csv(spark, scratch, schema).collect()


def test_command_line_runs_a_job(spark, data_dir, scratch):
    from ledgerline.__main__ import main

    assert main(["tags_per_job", os.path.join(data_dir, "sf0.01"), scratch]) == 0
    assert spark.read.parquet(scratch).count() > 0


def test_replace_days_refuses_rows_between_listed_days(spark, scratch):
    target = ParquetTable(spark, scratch, ENRICHED, day_column="txn_ts")
    target.write(_enriched(spark, [("keep", ts("2024-03-05 12:00:00"))]))
    stray = _enriched(spark, [("stray", ts("2024-03-05 01:00:00"))])
    with pytest.raises(ValueError, match="outside"):
        target.replace_days(stray, ["2024-03-04", "2024-03-06"])
    assert [r.txn_hash for r in target.read().collect()] == ["keep"]


def test_serving_paths_with_quotes(spark, scratch):
    target = ParquetTable(spark, f"{scratch}/it's", ENRICHED, day_column="txn_ts")
    target.write(_enriched(spark, [("a", ts("2024-03-04 12:00:00")), ("b", ts("2024-03-06 12:00:00"))]))
    target.delete_days(["2024-03-04"])
    assert [r.txn_hash for r in target.read().collect()] == ["b"]
