"""Jobs without an exact SQL statement, checked against brute force, exact
counterparts or held-out accuracy."""

import datetime as dt
import json
import math
import os
import pickle
from urllib.parse import urlencode
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import entrypoints as E
from ledgerline.operators import classifier
from ledgerline.plans import jobs
from ledgerline.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


def _root(data_dir, folder):
    return os.path.join(data_dir, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_counts_within_five_percent(spark, data_dir, folder):
    root = _root(data_dir, folder)
    tt = Tables(spark, root).token_transfers
    from ledgerline.functions.windows import utc_date

    exact = {r.day: r for r in tt.groupBy(utc_date("block_timestamp").alias("day")).agg(
        F.countDistinct("from_address").alias("s"), F.countDistinct("to_address").alias("r"),
        F.count(F.lit(1)).alias("n")).collect()}
    got = E.approx_daily_distinct_senders(spark, root).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        e = exact[r.day]
        assert r.n_rows == e.n
        assert abs(r.senders - e.s) <= 0.05 * e.s and abs(r.receivers - e.r) <= 0.05 * e.r

    per_token = {r.token_address: r for r in tt.groupBy("token_address").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("to_address").alias("r")).collect()}
    got = {r.token_address: r for r in E.approx_distinct_counterparties(spark, root).collect()}
    assert set(got) == {a for a, r in per_token.items() if r.n >= 1000}
    for a, r in got.items():
        assert r.n_rows == per_token[a].n and abs(r.receivers - per_token[a].r) <= 0.05 * per_token[a].r


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_meet_their_bounds(spark, data_dir, folder):
    root = _root(data_dir, folder)
    tt = Tables(spark, root).token_transfers
    n = tt.count()
    counts = {r.token_address: r["count"] for r in tt.groupBy("token_address").count().collect()}
    got = {r.token_address: r.est_rows for r in E.approx_top_tokens(spark, root).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.009 * n and abs(est - counts[a]) <= 0.001 * n for a, est in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    root = _root(data_dir, folder)
    rows = jobs.ledger_legs_for_days(spark, root, E.DAY, E.DAY).where(F.col("quantity").isNotNull())
    values = {}
    for r in rows.select("transfer_type", "quantity").collect():
        values.setdefault(r.transfer_type, []).append(r.quantity)
    got = E.approx_quantity_quantiles(spark, root).collect()
    assert {r.transfer_type for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.transfer_type])
        n = len(vs)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_classifier_held_out_agreement(spark, data_dir):
    for folder in ("sf0.01", "sf0.1"):
        model = classifier.train(Tables(spark, _root(data_dir, folder)).contracts)
        assert model.heldout_rows > 0 and model.heldout_agreement >= 0.9
    t = Tables(spark, _root(data_dir, "sf0.01"))
    got = E.erc721_classifier(spark, _root(data_dir, "sf0.01"))
    assert got.count() == t.contracts.where(F.col("is_erc721").isNull()).count()


def _runs(data_dir, folder):
    return pq.read_table(os.path.join(_root(data_dir, folder), "dag_run.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_conf_matches_python(spark, data_dir, folder):
    # The test data is trusted, so plain pickle.loads gives the expected values.
    want = {r["id"]: None if r["conf"] is None else pickle.loads(r["conf"]) for r in _runs(data_dir, folder)}
    got = {r.id: r.conf_json for r in E.decode_conf(spark, _root(data_dir, folder)).collect()}
    assert set(got) == set(want)
    for i, text in got.items():
        assert (None if text is None else json.loads(text)) == want[i]


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_fields_match_python(spark, data_dir, folder):
    got = {r.id: r for r in E.run_fields(spark, _root(data_dir, folder)).collect()}
    hk = ZoneInfo("Asia/Hong_Kong")
    for r in _runs(data_dir, folder):
        g = got[r["id"]]
        assert g.run_url == f"http://localhost:8080/dags/{r['dag_id']}/grid?" + urlencode({"dag_run_id": r["run_id"]})
        assert g.trigger_type == ("manual" if r["run_id"].startswith("manual__") else "scheduled")
        ex = r["execution_date"].astimezone(dt.timezone.utc)
        assert g.trigger_time == ex.strftime("%Y-%m-%d %H:%M:%S")
        assert g.trigger_time_hkt == ex.astimezone(hk).strftime("%Y-%m-%d %H:%M:%S")
        conf = pickle.loads(r["conf"]) if r["conf"] is not None else {}
        root_id = conf.get("root_dag_id")
        assert g.root_dag_id == ("None" if root_id is None else str(root_id))


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_history_and_json_lines_match_python(spark, data_dir, folder):
    root = _root(data_dir, folder)
    tags = {}
    for r in pq.read_table(os.path.join(root, "dag_tag.parquet")).to_pylist():
        tags.setdefault(r["dag_id"], []).append(r["name"])
    lo = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    want = {r["id"]: r for r in _runs(data_dir, folder)
            if r["end_date"] is not None and lo <= r["end_date"] < lo + dt.timedelta(days=1)}
    got = {r.id: r for r in E.run_history(spark, root).collect()}
    assert set(got) == set(want)
    for i, g in got.items():
        w = want[i]
        assert g.tags == (",".join(sorted(tags[w["dag_id"]])) if w["dag_id"] in tags else None)
        assert (None if g.conf is None else json.loads(g.conf)) == (
            None if w["conf"] is None else pickle.loads(w["conf"]))
        assert g.project_id == E.PROJECT_ID and g.state == w["state"]
    lines = {r.id: json.loads(r.line) for r in E.jsonl_export(spark, root).collect()}
    assert set(lines) == set(want)
    for i, obj in lines.items():
        assert set(obj) == {f for f in got[i].asDict()}
        assert obj["conf"] == (None if want[i]["conf"] is None else pickle.loads(want[i]["conf"]))
        end = dt.datetime.fromisoformat(obj["end_date"].replace("Z", "+00:00"))
        assert end == want[i]["end_date"]


def test_ledger_day_replace_holds_each_day_once(spark, data_dir):
    root = _root(data_dir, "sf0.01")
    got = E.ledger_day_replace(spark, root)
    want = jobs.ledger_legs_for_days(spark, root, "2024-03-04", "2024-03-05")
    assert sorted(tuple(r) for r in got.drop("id").collect()) == sorted(tuple(r) for r in want.collect())
    assert got.select("id").distinct().count() == got.count()
