"""Run history kept right while records are corrected, reopened and repeated."""

import datetime as dt
import itertools

from helpers import frame, ts

from ledgerline.plans import jobs
from ledgerline.streaming import jobs as streams

RUN = {"dag_id": "d", "run_id": "manual__1", "run_type": "manual", "external_trigger": True, "state": "success",
       "execution_date": ts("2024-03-01 00:00:00")}


def record(number, updated, end):
    return RUN | {"id": number, "updated_at": ts(f"2024-03-05 {updated}:00:00"), "end_date": end and ts(f"2024-03-{end} 01:00:00")}


def test_the_newest_record_counts_in_any_order(spark, scratch):
    records = [record(1, "01", "01"), record(1, "02", "02"), record(2, "01", "01"), record(2, "03", None), record(3, "01", "04")]
    tags = frame(spark, "dag_tag", [{"dag_id": "d", "name": "b"}, {"dag_id": "d", "name": "a"}])
    for number, order in enumerate([records, records[::-1]]):
        base = f"{scratch}/{number}"
        for rows in itertools.batched([*order, order[0]], 2):  # each pair arrives after a restart
            frame(spark, "dag_run", list(rows)).write.mode("append").parquet(f"{base}/dag_run.parquet")
            source = streams.read_stream(spark, base, "dag_run")
            streams.run_history(spark, source, tags, "p", f"{base}/table", f"{base}/checkpoint").awaitTermination()
        got = jobs.read_run_history(spark, f"{base}/table").collect()
        assert sorted((r.id, r.ds, r.tags, r.project_id) for r in got) == [
            (1, dt.date(2024, 3, 2), "a,b", "p"), (3, dt.date(2024, 3, 4), "a,b", "p")]
