"""Run history: config decoding, tags, day export and notification fields."""

import datetime as dt
import json
import os
import pickle

import pytest
from pyspark.sql import functions as F

from helpers import frame, ts
from ledgerline.operators import notifications, runs
from ledgerline.plans import jobs
from ledgerline.sources.tables import Tables


class _Thing:
    pass


def test_decode_plain_dicts_and_refuse_globals(spark):
    cfg = {"root_dag_id": "ingest", "n": 3, "ok": True, "x": None, "l": [1, "é"], "f": 1.5}
    assert json.loads(runs.decode_config(pickle.dumps(cfg, protocol=0))) == cfg
    assert json.loads(runs.decode_config(pickle.dumps(cfg, protocol=4))) == cfg
    assert runs.decode_config(None) is None
    # A pickle naming a class and bytes that are not a pickle, made up for the test.
    with pytest.raises(runs.UnsafeConfig):
        runs.decode_config(pickle.dumps({"t": _Thing()}))
    with pytest.raises(runs.UnsafeConfig):
        runs.decode_config(b"not a pickle")
    df = frame(spark, "dag_run", [{"id": 1, "conf": pickle.dumps(cfg)}, {"id": 2, "conf": None}])
    out = {r.id: r.conf_json for r in runs.decode_conf(df).collect()}
    assert json.loads(out[1]) == cfg and out[2] is None
    # A stored config naming a global (a date object), made up for the test.
    bad = frame(spark, "dag_run", [{"id": 3, "conf": pickle.dumps(dt.date(2024, 1, 1))}])
    with pytest.raises(Exception, match="global"):
        runs.decode_conf(bad).collect()


def test_tags_sorted_by_code_point(spark):
    tags = frame(spark, "dag_tag", [{"dag_id": "a", "name": n} for n in ["lake ", "Chain", "chain", "b"]])
    assert runs.tags_per_job(tags).first().tags == "Chain,b,chain,lake "


def test_run_fields(spark):
    conf = pickle.dumps({"root_dag_id": "root"})
    df = frame(spark, "dag_run", [
        {"id": 1, "dag_id": "d", "run_id": "manual__1", "execution_date": ts("2023-12-20 16:30:00"), "conf": conf},
        {"id": 2, "dag_id": "d", "run_id": "manualXY1", "execution_date": ts("2023-12-20 16:30:00")},
        {"id": 3, "dag_id": "d", "run_id": "backfill__1 x", "execution_date": ts("2023-12-20 16:30:00")},
    ])
    got = {r.id: r for r in notifications.run_fields(df).collect()}
    assert got[1].trigger_type == "manual" and got[2].trigger_type == "scheduled" == got[3].trigger_type
    assert got[1].trigger_time_hkt == "2023-12-21 00:30:00" and got[1].trigger_time == "2023-12-20 16:30:00"
    assert got[1].root_dag_id == "root" and got[2].root_dag_id == "None"
    assert got[3].run_url == "http://localhost:8080/dags/d/grid?dag_run_id=backfill__1+x"


def test_subjects_by_kind(spark):
    # Runs, alert settings and addresses made up for the test.
    runs_df = frame(spark, "dag_run", [
        {"id": 1, "dag_id": "d", "state": "success", "run_id": "r"},
        {"id": 2, "dag_id": "d", "state": "failed", "run_id": "r",
         "conf": pickle.dumps({"country_region": "hk", "banner": "B"})},
    ])
    ctx = frame(spark, "notify_context", [
        {"dag_id": "d", "kind": k, "is_email_active": a, "email": ["x@example.com"], "email_cc": [],
         "email_subject_prefix": "[##DAG_ID##]", "email_subject": "custom", "support_analyst": "s"}
        for k, a in [("success", True), ("ticket_alert", False), ("custom_alert", None), ("task_failure", True),
                     ("job_failure", True), ("sla_miss", True)]])
    got = {(r.id, r.kind): r for r in notifications.notification_subjects(runs_df, ctx).collect()}
    assert set(got) == {(1, "success"), (2, "ticket_alert"), (2, "custom_alert"), (2, "task_failure"),
                        (2, "job_failure")}
    assert got[(1, "success")].subject == "[d] Succeeded " and got[(1, "success")].sent
    assert got[(2, "ticket_alert")].subject == "Open Ticket: [Datalake] hk/B Ingestion Monitoring Failed"
    assert got[(2, "custom_alert")].subject == "custom" and got[(2, "custom_alert")].sent is False
    assert got[(2, "task_failure")].recipients == [""] and got[(2, "task_failure")].cc == [""]
    assert got[(2, "job_failure")].subject == "[Datalake]  d Monitoring - Failed "
    bodies = {r.kind: r.html_body for r in notifications.run_notifications(runs_df, ctx, frame(spark, "run_alert", [])).collect()}
    assert bodies["ticket_alert"].count("<tr>") == 14 and bodies["success"].count("<tr>") == 11


def test_run_history_partition_rules(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    expected = runs.runs_for_day(t.dag_run, "2024-03-05").count()
    jobs.export_run_history(spark, root, scratch, "2024-03-05", "p")
    jobs.export_run_history(spark, root, scratch, "2024-03-06", "p")
    jobs.export_run_history(spark, root, scratch, "2024-03-05", "p")
    assert jobs.export_run_history(spark, root, scratch, "2030-01-01", "p") == 0
    back = jobs.read_run_history(spark, scratch)
    assert back.where(F.col("ds") == "2024-03-05").count() == expected
    assert back.groupBy("id").count().where("count > 1").count() == 0
    assert {str(r.ds) for r in back.select("ds").distinct().collect()} == {"2024-03-05", "2024-03-06"}


def test_bodies_escape_text_and_sla_settings_render(spark):
    runs_df = frame(spark, "dag_run", [{"id": 1, "dag_id": "d<x>", "state": "failed", "run_id": "r&1"}])
    # Settings text with markup and a bare percent sign, made up for the test.
    ctx = frame(spark, "notify_context", [
        {"dag_id": "d<x>", "kind": "custom_alert", "is_email_active": True, "email": ["a@example.com"],
         "email_cc": [], "email_subject": "s", "email_message": "<script>100%{}</script>", "support_analyst": "x"},
        {"dag_id": "d<x>", "kind": "sla_miss", "email": ["b@example.com"], "email_subject": "late",
         "email_message": "<p>late</p>", "support_analyst": "x"},
    ])
    alerts = frame(spark, "run_alert", [{"id": 1, "sla_missed": True}])
    made = {r.kind: r for r in notifications.run_notifications(runs_df, ctx, alerts).collect()}
    assert set(made) == {"custom_alert", "sla_miss"}
    body = made["custom_alert"].html_body
    assert "&lt;script&gt;100%{}&lt;/script&gt;" in body and "<script>" not in body
    assert "d&lt;x&gt;" in body and "r%261" in body
    sla = made["sla_miss"]
    assert (sla.id, sla.subject, sla.html_body, sla.recipients) == (1, "late", "<p>late</p>", ["b@example.com"])
    assert sla.run_url.endswith("r%261") and sla.sent


def test_failure_bodies_tell_what_the_failing_run_knew(spark):
    # Runs, settings and error text made up for the test.
    conf = pickle.dumps({"root_dag_id": "from-conf", "country_region": "xx", "banner": "yy"})
    runs_df = frame(spark, "dag_run", [{"id": i, "dag_id": "d", "state": "failed", "run_id": "r", "conf": conf} for i in (1, 2)]
                    + [{"id": 3, "dag_id": "d", "state": "running", "run_id": "r"}, {"id": 4, "dag_id": "e", "state": "success", "run_id": "r"}])
    ctx = frame(spark, "notify_context", [
        {"dag_id": "d", "kind": kind, "email": ["a@example.com"], "email_message": "given text", "country_region": "zz", "support_analyst": "s"}
        for kind in ("task_failure", "job_failure", "sla_miss")])
    alerts = frame(spark, "run_alert", [
        {"id": 1, "sla_missed": False, "exception": "x < 1 & 100%", "root_dag_id": "root", "country_region": "HK"},
        {"id": 3, "sla_missed": True}, {"id": 4, "sla_missed": True}])
    made = {(r.id, r.kind): r.html_body for r in notifications.run_notifications(runs_df, ctx, alerts).collect()}
    assert set(made) == {(1, "task_failure"), (1, "job_failure"), (2, "task_failure"), (2, "job_failure"), (3, "sla_miss")}
    for kind in ("task_failure", "job_failure"):
        told, untold = made[1, kind], made[2, kind]
        assert "d failed, exception: x &lt; 1 &amp; 100%<" in told and "<td>root<" in told and "<td>HK/None<" in told
        assert "d failed, exception: None<" in untold and "<td>None/None<" in untold
        assert not any(text in told + untold for text in ("from-conf", "given text", "xx", "zz"))
    assert made[3, "sla_miss"] == "given text"
