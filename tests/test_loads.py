"""Loads that stop and are repeated."""

from collections import Counter

import pytest

from ledgerline.sources import staging
from ledgerline.sources.loads import LoadedTable, load_folder

KINDS = "k string, n long"


class Stopping(LoadedTable):
    def _log(self, number, shards):
        if number == 2:
            raise InterruptedError
        super()._log(number, shards)


def test_each_row_is_loaded_once_however_often_a_load_stops(spark, scratch):
    rows = [("a", 1), ("a", 1), ("\\N", None), (None, 2), ("", 3), ("x\ny,\"", 4)]
    shard, folder = spark.createDataFrame(rows, KINDS).coalesce(1), f"{scratch}/t_from_a_to_b"
    three = spark.createDataFrame(rows * 2 + [("other", 5)], KINDS).coalesce(1)
    staging.export_csv(three, folder, max_records_per_file=len(rows))  # two equal shards and a third
    want, before = Counter(rows * 2 + [("other", 5)]), ("before", 0)
    table = Stopping(spark, f"{scratch}/table", shard.schema)
    table.append(spark.createDataFrame([before], KINDS))
    with pytest.raises(InterruptedError):
        load_folder(table, folder, shards_at_once=1)
    held = Counter(map(tuple, table.read().collect()))
    assert 1 < held.total() < 1 + want.total()
    table = LoadedTable(spark, table.path, table.schema)
    assert [load_folder(table, folder, shards_at_once=1) for _ in range(2)] == [2, 0]
    assert Counter(map(tuple, table.read().collect())) == want + Counter([before]) and table.log().count() == 3
    staging.export_csv(shard, folder)  # exported anew, under other file names
    assert load_folder(table, folder) == 0 and load_folder(table, folder, source="another window") == 1


def test_a_bad_line_leaves_the_table_as_it_was(spark, scratch):
    staging.export_csv(spark.createDataFrame([("a", "not a number")], "k string, n string"), f"{scratch}/bad")
    table = LoadedTable(spark, f"{scratch}/table", spark.createDataFrame([], KINDS).schema)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load_folder(table, f"{scratch}/bad")
    assert table.read().count() == 0 == table.log().count()
