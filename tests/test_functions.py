"""Column functions on made-up values, including NULLs and malformed text."""

import datetime as dt

from pyspark.sql import functions as F

from caretally.functions import casts, periods
from caretally.functions.text import name_key
from caretally.operators import filters


def test_calendar_keys(spark):
    df = spark.createDataFrame([("2021/03/05", dt.date(2021, 3, 5), 2021, 3),
                                ("2021", None, None, 3), (None, None, 2021, None)],
                               "week string, d date, y int, m int")
    rows = df.select(periods.year_text("week"), periods.month_key("d"),
                     periods.month_label("y", "m"), periods.split_part("week", "/", 1),
                     periods.split_part("week", "/", 5)).collect()
    assert [tuple(r) for r in rows] == [("2021", "2021-03", "2021-3", "03", None),
                                        ("2021", None, None, None, None),
                                        (None, None, None, None, None)]


def test_week_validation(spark):
    df = spark.createDataFrame([("2021/02/28",), ("2021/02/30",), ("2021-02-28",), ("2021/2/28",),
                                (None,), (" 2021/02/28",)], "w string")
    got = [r[0] for r in df.select(casts.is_valid_week("w")).collect()]
    assert got == [True, False, False, False, False, False]


def test_identifier_failures(spark):
    # Made-up identifiers, malformed on purpose.
    df = spark.createDataFrame([("00501",), ("123.7",), ("12F34567",), ("12345-6789",), (None,),
                                ("99999999999",), ("-4",), ("12.",), (".5",), ("\t12 ",),
                                ("-.5",), (".",), ("",), ("1.2.3",), ("1 2",), ("2147483647.9",),
                                ("+7",)], "v string")
    got = [tuple(r) for r in df.select(casts.identifier_fails("v"),
                                       casts.integer_identifier("v")).collect()]
    assert got == [(False, 501), (False, 123), (True, None), (True, None), (False, None),
                   (True, None), (False, -4), (False, 12), (False, 0), (False, 12), (False, 0),
                   (True, None), (True, None), (True, None), (True, None), (False, 2147483647),
                   (False, 7)]


def test_name_key_ignores_case_and_spacing_but_not_accents(spark):
    # Made-up hospital names.
    df = spark.createDataFrame([("  St.  Mary's\tHospital ",), ("ST. MARY'S HOSPITAL",),
                                ("Sté Marie",)], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] == "st. mary's hospital"
    assert keys[2] == "sté marie"


def test_metric_filters(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-999999.0,), (None,), (-2.0,)], "x double")
    assert [r[0] for r in filters.filter_reported(df, ["x"]).collect()] == [1.0, 0.0, -2.0]
    assert [r[0] for r in filters.filter_nonzero(df, ["x"]).collect()] == [1.0, -999999.0, -2.0]
    assert filters.filter_null(df, "x").count() == 1
    agg = df.agg(F.sum("x").alias("s"), F.sum(F.when(F.lit(False), F.col("x"))).alias("t"))
    assert filters.having_complete(agg, ["s"]).count() == 1
    assert filters.having_complete(agg, ["s", "t"]).count() == 0


def test_smoothing_of_short_and_long_series(spark):
    from caretally.operators.series import exponential_smoothing

    # Made-up series: one short and one long.
    rows = [("a", i, float(i % 5)) for i in range(30)] + [("b", i, float(i % 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, v double")

    def expected(alpha):
        out = {}
        for key in ("a", "b"):
            prev = None
            for k, t, v in sorted(r for r in rows if r[0] == key):
                prev = v if prev is None else alpha * v + (1 - alpha) * prev
                out[(k, t)] = prev
        return out

    for alpha in (0.3, 0.9):
        got = {(r["k"], r["t"]): r["s"] for r in exponential_smoothing(df, ["k"], "t", "v", alpha, "s").collect()}
        want = expected(alpha)
        assert all(abs(got[k] - want[k]) < 1e-9 * max(1, abs(want[k])) for k in want), alpha
