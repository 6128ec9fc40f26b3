"""Run notifications as a table: kind, recipients, subject, link and HTML body.

For every run and each alert setting of its job, the notification a run
would trigger: ``success`` for successful runs; ``ticket_alert``,
``custom_alert``, ``task_failure`` and ``job_failure`` for failed runs;
``sla_miss`` for runs that missed their SLA, whatever their state.  The alert table
holds what only the failing or late run knew: the error and the job's parameters.
Everything is a column expression; the settings table is small and joins the
run table by job id, so Spark broadcasts it by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import form_encode, html_escape, or_none
from ledgerline.operators.runs import conf_json
from ledgerline.session import use_utc

# Link target of a run in the scheduler's web view.
DEFAULT_BASE_URL = "http://localhost:8080"
DEFAULT_VIEW = "grid"
HKT_ZONE = "Asia/Hong_Kong"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Alert kinds a failed run triggers, and the kinds gated by the active flag.
FAILURE_KINDS = ["ticket_alert", "custom_alert", "task_failure", "job_failure"]
GATED_KINDS = ["success", "custom_alert"]


def _conf_value(conf_text: Column, key: str) -> Column:
    return F.get_json_object(conf_text, f"$.{key}")


def run_fields(dag_run: DataFrame, base_url: str = DEFAULT_BASE_URL, view: str = DEFAULT_VIEW) -> DataFrame:
    """Per run: link, trigger type, trigger time in UTC and in Hong Kong time, root job id."""
    use_utc(dag_run.sparkSession)
    return _with_run_fields(dag_run.withColumn("_conf", conf_json("conf")), base_url, view).select(
        "id", "run_url", "trigger_type", "trigger_time", "trigger_time_hkt", "root_dag_id"
    )


def run_url(base_url: str, view: str) -> Column:
    """The link to a run in the scheduler's web view."""
    return F.concat(F.lit(f"{base_url}/dags/"), F.col("dag_id"), F.lit(f"/{view.lower()}?dag_run_id="), form_encode("run_id"))


def _with_run_fields(runs: DataFrame, base_url: str, view: str) -> DataFrame:
    return runs.select(
        "*",
        run_url(base_url, view).alias("run_url"),
        F.when(F.col("run_id").startswith(F.lit("manual__")), F.lit("manual"))
        .otherwise(F.lit("scheduled"))
        .alias("trigger_type"),
        F.date_format("execution_date", TIME_FORMAT).alias("trigger_time"),
        F.date_format(F.from_utc_timestamp("execution_date", HKT_ZONE), TIME_FORMAT).alias("trigger_time_hkt"),
        or_none(_conf_value(F.col("_conf"), "root_dag_id")).alias("root_dag_id"),
    )


def _pairs(dag_run: DataFrame, notify_context: DataFrame) -> DataFrame:
    """Each run with each alert setting its final state triggers."""
    settings = notify_context.dropDuplicates(["dag_id", "kind"])
    runs = dag_run.where(F.col("state").isin("success", "failed"))
    triggered = (
        ((F.col("state") == "success") & (F.col("kind") == "success"))
        | ((F.col("state") == "failed") & F.col("kind").isin(*FAILURE_KINDS))
    )
    return runs.join(settings, "dag_id", "inner").where(triggered).withColumn("_conf", conf_json("conf"))


def _subject(dag_id: Column) -> Column:
    country_banner_from_conf = F.concat(
        or_none(_conf_value(F.col("_conf"), "country_region")), F.lit("/"),
        or_none(_conf_value(F.col("_conf"), "banner")),
    )
    kind = F.col("kind")
    return (
        F.when(
            kind == "success",
            F.concat(F.replace(F.col("email_subject_prefix"), F.lit("##DAG_ID##"), dag_id), F.lit(" Succeeded ")),
        )
        .when(
            kind == "ticket_alert",
            F.concat(F.lit("Open Ticket: [Datalake] "), country_banner_from_conf, F.lit(" Ingestion Monitoring Failed")),
        )
        .when(kind == "custom_alert", F.col("email_subject"))
        .when(kind.isin("task_failure", "job_failure"),
              F.concat(F.lit("[Datalake]  "), dag_id, F.lit(" Monitoring - Failed ")))
    )


def _recipients(column: str) -> Column:
    return F.when(F.col("kind") == "task_failure", F.array(F.lit(""))).otherwise(F.col(column))


def _sent() -> Column:
    return F.when(F.col("kind").isin(*GATED_KINDS), F.coalesce(F.col("is_email_active"), F.lit(False))).otherwise(
        F.lit(True)
    )


def notification_subjects(dag_run: DataFrame, notify_context: DataFrame) -> DataFrame:
    """Per (run, triggered alert kind): subject, recipients, cc and whether it is sent."""
    return _pairs(dag_run, notify_context).select(
        "id",
        "kind",
        _subject(F.col("dag_id")).alias("subject"),
        _recipients("email").alias("recipients"),
        _recipients("email_cc").alias("cc"),
        _sent().alias("sent"),
    )


# Report layout: the labelled rows of the short (11-row) and ticket (14-row)
# templates, in order.  Values in angle brackets are filled from run fields.
_SHORT_ROWS = [
    ("SLA Priority", "<sla_priority>"),
    ("Support Analyst", "<support_analyst>"),
    ("Country/Banner", "<country_banner>"),
    ("Cloud Composer", "<cloud_composer>"),
    ("Pipeline Name", "<pipeline_name>"),
    ("Root DAG ID", "<root_dag_id>"),
    ("Pipeline Run Id", "<pipeline_run_id>"),
    ("Pipeline Run Url", "<pipeline_run_url>"),
    ("Pipeline Trigger Time", "<pipeline_trigger_time>"),
    ("Pipeline Trigger Type", "<pipeline_trigger_type>"),
    ("Message", "<message>"),
]
_TICKET_ROWS = [
    ("SLA Priority", "<sla_priority>"),
    ("Support Analyst", "<support_analyst>"),
    ("Country/Banner", "<country_banner>"),
    ("Prerequisite Job Name", "Refer to Cloud Composer Error Message below"),
    ("Cloud Composer", "<cloud_composer>"),
    ("Pipeline Name", "<pipeline_name>"),
    ("Root DAG ID", "<root_dag_id>"),
    ("Config Name Prefix", "Refer to Cloud Composer Error Message below"),
    ("Pipeline Run Id", "<pipeline_run_id>"),
    ("Pipeline Run Url", "<pipeline_run_url>"),
    ("Pipeline Trigger Time", "<pipeline_trigger_time>"),
    ("Pipeline Trigger Type", "<pipeline_trigger_type>"),
    ("Message", "<message>"),
    ("Instructions(for Monitoring team)", "<instructions>"),
]

_HEAD = '<!DOCTYPE html>\n<html>\n<body>\n<table border="1" cellpadding="6">\n'
_TAIL = "</table>\n</body>\n</html>"


def _render(rows: list[tuple[str, str]], fields: dict[str, Column]) -> Column:
    parts: list[Column] = [F.lit(_HEAD)]
    for label, value in rows:
        parts.append(F.lit(f"    <tr><th>{label}</th><td>"))
        if value.startswith("<"):
            name = value[1:-1]
            cell = html_escape(or_none(fields[name]))
            if name == "pipeline_run_url":
                parts += [F.lit('<a href="'), cell, F.lit('">'), cell, F.lit("</a>")]
            else:
                parts.append(cell)
        else:
            parts.append(F.lit(value))
        parts.append(F.lit("</td></tr>\n"))
    parts.append(F.lit(_TAIL))
    return F.concat(*parts)


def run_notifications(
    dag_run: DataFrame,
    notify_context: DataFrame,
    run_alert: DataFrame,
    *,
    base_url: str = DEFAULT_BASE_URL,
    view: str = DEFAULT_VIEW,
    composer_name: str | None = None,
) -> DataFrame:
    """The notification table: kind, recipients, cc, subject, run link, HTML body and
    whether it is sent.  Text from runs and settings is HTML-escaped in the body.

    Success bodies show the trigger time in Hong Kong time, the others in UTC.
    Ticket and failure bodies leave the SLA priority and support analyst as the
    placeholders ``#sla_priority#`` and ``#support_analyst#``.  Failure bodies name the
    error, root job, country and banner of the run's alert row; without one they say None.
    The body of an SLA miss is the settings' message as it stands.
    """
    use_utc(dag_run.sparkSession)
    details = run_alert.select("id", F.struct("exception", "root_dag_id", "country_region", "banner").alias("alert"))
    pairs = _with_run_fields(_pairs(dag_run, notify_context), base_url, view).join(details, "id", "left")
    kind = F.col("kind")
    failure = kind.isin("task_failure", "job_failure")
    conf_cb = F.concat(
        or_none(_conf_value(F.col("_conf"), "country_region")), F.lit("/"),
        or_none(_conf_value(F.col("_conf"), "banner")),
    )
    settings_cb = F.concat(or_none("country_region"), F.lit("/"), or_none("banner"))
    placeholder = kind.isin("ticket_alert", "task_failure", "job_failure")
    alert_cb = F.concat(or_none(F.col("alert.country_region")), F.lit("/"), or_none(F.col("alert.banner")))
    failure_message = F.concat(F.col("dag_id"), F.lit(" failed, exception: "), or_none(F.col("alert.exception")))
    fields = {
        "sla_priority": F.when(placeholder, F.lit("#sla_priority#")).otherwise(F.col("sla_priority")),
        "support_analyst": F.when(placeholder, F.lit("#support_analyst#")).otherwise(F.col("support_analyst")),
        "country_banner": F.when(kind == "success", settings_cb)
        .when(kind == "custom_alert", F.coalesce(F.nullif(F.col("country_banner"), F.lit("")), conf_cb))
        .when(kind == "ticket_alert", conf_cb)
        .otherwise(alert_cb),
        "cloud_composer": F.lit(composer_name).cast("string"),
        "pipeline_name": F.col("dag_id"),
        "root_dag_id": F.when(failure, F.col("alert.root_dag_id")).otherwise(F.col("root_dag_id")),
        "pipeline_run_id": F.col("run_id"),
        "pipeline_run_url": F.col("run_url"),
        "pipeline_trigger_time": F.when(kind == "success", F.col("trigger_time_hkt")).otherwise(F.col("trigger_time")),
        "pipeline_trigger_type": F.col("trigger_type"),
        "message": F.when(kind == "success", F.concat(F.col("dag_id"), F.lit(" successfully ran")))
        .when(failure, failure_message)
        .otherwise(F.col("email_message")),
        "instructions": F.col("instructions"),
    }
    body = F.when(kind == "ticket_alert", _render(_TICKET_ROWS, fields)).otherwise(_render(_SHORT_ROWS, fields))
    by_state = pairs.select(
        "id",
        "dag_id",
        "kind",
        _recipients("email").alias("recipients"),
        _recipients("email_cc").alias("cc"),
        _subject(F.col("dag_id")).alias("subject"),
        "run_url",
        body.alias("html_body"),
        _sent().alias("sent"),
    )
    return by_state.unionByName(sla_miss_notifications(dag_run, notify_context, run_alert, base_url=base_url, view=view))


def notification_html_body(dag_run: DataFrame, notify_context: DataFrame, run_alert: DataFrame, **kwargs) -> DataFrame:
    """``id``, ``kind`` and the rendered HTML body of each notification."""
    return run_notifications(dag_run, notify_context, run_alert, **kwargs).select("id", "kind", "html_body")


def sla_miss_notifications(
    dag_run: DataFrame, notify_context: DataFrame, run_alert: DataFrame,
    *, base_url: str = DEFAULT_BASE_URL, view: str = DEFAULT_VIEW,
) -> DataFrame:
    """Runs that missed their SLA, for jobs with settings for it: given subject, and the
    given message as the whole body."""
    settings = notify_context.where(F.col("kind") == "sla_miss").dropDuplicates(["dag_id"])
    late = dag_run.join(run_alert.where("sla_missed").select("id"), "id", "left_semi")
    return late.join(settings, "dag_id").select(
        "id", "dag_id", "kind", F.col("email").alias("recipients"), F.col("email_cc").alias("cc"),
        F.col("email_subject").alias("subject"), run_url(base_url, view).alias("run_url"),
        F.col("email_message").alias("html_body"), F.lit(True).alias("sent"),
    )
