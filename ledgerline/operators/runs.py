"""Scheduler run history: finished runs of a day, decoded config and job tags.

The run table stores each run's config as a pickled dict.  Decoding it is the
only step Spark has no built-in for, so it runs as an Arrow-batched pandas
UDF with an unpickler that refuses every global: plain text, numbers,
booleans, None, lists and dicts decode; anything naming a class or function,
and bytes that are not a pickle, fail the job.

Tags are aggregated per job before they meet the runs (one row per job), so
the join with the run table is many-to-one and its small side is broadcast by
measured size.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import config_codec
from ledgerline.functions.windows import DateLike, in_day, in_days, utc_date
from ledgerline.schemas import RUN_COLUMNS, RUN_HISTORY, column_names

RUN_HISTORY_COLUMNS = column_names(RUN_HISTORY)


# Ship the decoder to Python workers by value, so they need not import this package.
cloudpickle.register_pickle_by_value(config_codec)

_decode_config_batch = F.pandas_udf(config_codec.decode_batch, T.StringType())
UnsafeConfig = config_codec.UnsafeConfig
decode_config = config_codec.decode_config


def conf_json(conf: Column | str = "conf") -> Column:
    """The pickled ``conf`` column decoded to JSON text."""
    c = F.col(conf) if isinstance(conf, str) else conf
    return _decode_config_batch(c)


def decode_conf(dag_run: DataFrame) -> DataFrame:
    """``id`` and ``conf_json`` for every run."""
    return dag_run.select("id", conf_json("conf").alias("conf_json"))


def tags_per_job(dag_tag: DataFrame) -> DataFrame:
    """Each job's tag names, sorted by code point and joined with ','."""
    return dag_tag.groupBy("dag_id").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ",").alias("tags")
    )


def finished_on(day: DateLike) -> Column:
    """Runs that ended on ``day``: half-open on end time, NULL end out."""
    return in_day("end_date", day)


def runs_for_day(dag_run: DataFrame, day: DateLike) -> DataFrame:
    return dag_run.where(finished_on(day)).select(*RUN_COLUMNS)


def history_rows(runs: DataFrame, dag_tag: DataFrame, project_id: str | None) -> DataFrame:
    """Run-history rows for already selected runs: decoded config, sorted tags, project id."""
    tags = tags_per_job(dag_tag)
    return (
        runs.withColumn("conf", conf_json("conf"))
        .join(tags, "dag_id", "left")
        .withColumn("project_id", F.lit(project_id).cast("string"))
        .select(*RUN_HISTORY_COLUMNS)
    )


def run_history(dag_run: DataFrame, dag_tag: DataFrame, ds: DateLike, project_id: str | None) -> DataFrame:
    """One day's finished runs as run-history rows."""
    return history_rows(runs_for_day(dag_run, ds), dag_tag, project_id)


def run_history_range(
    dag_run: DataFrame, dag_tag: DataFrame, start_ds: DateLike, end_ds: DateLike, project_id: str | None
) -> DataFrame:
    """Run-history rows of every day in a closed range, with ``ds`` = UTC day of the end time.
    One job covers the whole range; each run lands in exactly one day."""
    runs = dag_run.where(in_days("end_date", start_ds, end_ds))
    return history_rows(runs, dag_tag, project_id).withColumn("ds", utc_date("end_date"))


# DuckDB statements for the plain selections above (``$ds`` is an ISO date).
RUNS_FOR_DAY_SQL = """
SELECT id, dag_id, queued_at, execution_date, start_date, end_date, state, run_id, external_trigger,
       run_type, data_interval_start, data_interval_end, updated_at, conf
FROM dag_run
WHERE end_date >= TIMESTAMPTZ '$ds 00:00:00+00' AND end_date < TIMESTAMPTZ '$ds 00:00:00+00' + INTERVAL 1 DAY
"""

TAGS_PER_JOB_SQL = """
SELECT dag_id, string_agg(name, ',' ORDER BY name) AS tags FROM dag_tag GROUP BY dag_id
"""
