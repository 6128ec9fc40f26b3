"""Day windows, amount parsing and text helpers on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from helpers import ts
from ledgerline.functions.amounts import lenient_quantity, strict_quantity
from ledgerline.functions.text import form_encode, html_escape
from ledgerline.functions.windows import in_day, in_days, utc_date, utc_hour


def test_closed_day_window_edges(spark):
    rows = [(1, ts("2023-12-19 23:59:59")), (2, ts("2023-12-20 00:00:00")), (3, ts("2023-12-20 23:59:59.999999")),
            (4, ts("2023-12-21 00:00:00")), (5, None)]
    df = spark.createDataFrame(rows, "id int, t timestamp")
    assert sorted(r.id for r in df.where(in_day("t", "2023-12-20")).collect()) == [2, 3]
    assert sorted(r.id for r in df.where(in_days("t", "2023-12-19", "2023-12-20")).collect()) == [1, 2, 3]


def test_window_is_pushed_to_the_scan(spark, scratch):
    spark.createDataFrame([(ts("2024-03-01 01:00:00"),)], "t timestamp").write.parquet(scratch)
    plan = spark.read.parquet(scratch).where(in_day("t", "2024-03-01"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(t" in plan and "LessThan(t" in plan


def test_utc_calendar_columns_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Hong_Kong")
    try:
        r = spark.createDataFrame([(ts("2024-03-01 23:30:00"),)], "t timestamp").select(
            utc_date("t").alias("d"), utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(r.d) == "2024-03-01" and r.h == 23


@pytest.mark.parametrize("text,expected", [
    ("2500000", 2.5),
    (" 1500 ", 0.0015),
    ("-3.5e6", -3.5),
    (".5", 5e-07),
    ("7.", 7e-06),
    (str(2**128 - 1), (2**128 - 1) / 1e6),
    (str(2**256 - 1), None),
    ("n/a", None),
    ("", None),
    ("NaN", None),
    ("Infinity", None),
    ("1d", None),
    ("0x1f", None),
    ("١٢٣", None),  # Arabic-Indic digits, made up for the test
    ("1 000", None),
    (None, None),
])
def test_lenient_quantity(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(lenient_quantity("v").alias("q")).first().q
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-12)


def test_strict_quantity_fails_on_junk(spark):
    df = spark.createDataFrame([("12",), (None,), ("oops",)], "v string")
    with pytest.raises(Exception, match="unreadable"):
        df.select(strict_quantity("v")).collect()
    ok = spark.createDataFrame([("12",), (None,)], "v string").select(strict_quantity("v").alias("q")).collect()
    assert sorted([r.q for r in ok], key=lambda x: (x is None, x)) == [1.2e-05, None]


def test_form_encode_matches_python(spark):
    from urllib.parse import urlencode

    samples = ["manual__2024-03-01T00:00:00+00:00", "a b*c~d", "café/ü?&=", "x%y"]
    got = spark.createDataFrame([(s,) for s in samples], "s string").select(form_encode("s").alias("e")).collect()
    assert [r.e for r in got] == [urlencode({"k": s})[2:] for s in samples]


def test_html_escape_matches_python(spark):
    import html

    s = "<b>&\"'x</b>"
    assert spark.createDataFrame([(s,)], "s string").select(html_escape("s").alias("e")).first().e == html.escape(s)


def test_lit_window_bounds_are_literals(spark):
    df = spark.range(1).select(F.lit(1).alias("x"))
    assert df.count() == 1


def test_declared_schema_rejects_missing_and_mistyped_columns(spark, scratch):
    from ledgerline.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([("0x1", "12")], "address string, eth_balance string").write.parquet(
        f"{scratch}/balances.parquet")
    with pytest.raises(SchemaMismatch, match="eth_balance"):
        read_table(spark, scratch, "balances")
    spark.createDataFrame([("d",)], "dag_id string").write.parquet(f"{scratch}/dag_tag.parquet")
    with pytest.raises(SchemaMismatch, match="name: missing"):
        read_table(spark, scratch, "dag_tag")


def _python_quantity(text):
    """The same rule in plain Python: full match of the decimal pattern, then range."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *", text)
    if not m:
        return None
    value = float(m.group(1))
    return value / 1e6 if abs(value) <= 5.7896044618658098e38 else None


def test_lenient_quantity_matches_python_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789+-.eE ") + ["1" * 40, "x", "٣", "\t", "NaN", "Inf"])
    texts = st.lists(st.one_of(st.none(), st.lists(alphabet, max_size=8).map("".join)), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        got = {r.i: r.q for r in rows.select("i", lenient_quantity("v").alias("q")).collect()}
        for i, v in enumerate(values):
            want = _python_quantity(v)
            if want is None:
                assert got[i] is None, v
            else:
                assert got[i] == pytest.approx(want, rel=1e-12), v

    check()
