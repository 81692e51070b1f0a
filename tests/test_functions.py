"""Column helpers on hand-made values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from anemo.functions import columns as C


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_compass_point_zero_is_south(spark):
    df = one_col(spark, [0, 4, 8, 12, 15, 16, -1, 128, None], "bigint")
    got = [r[0] for r in df.select(C.compass_point("x")).collect()]
    assert got == ["S", "W", "N", "E", "SSE", None, None, None, None]
    parity = [r[0] for r in df.select(C.compass_point("x", unknown="None")).collect()]
    assert parity[5:] == ["None"] * 4


def test_round1_is_half_up_on_decimal_text(spark):
    df = one_col(spark, [0.35, -0.35, 22.300000000000004, 993.9000000000001, 2.25, None], "double")
    got = [r[0] for r in df.select(C.round1("x")).collect()]
    assert got == [0.4, -0.4, 22.3, 993.9, 2.3, None]


def test_temperature_alert_is_strict_and_unrounded(spark):
    df = one_col(spark, [40.0, 40.04, 40.1, 40.000000000000014, None], "double")
    got = df.select(C.temperature_alert("x").alias("a"), C.round1("x").alias("t")).collect()
    assert [r.a for r in got] == [False, True, True, True, None]
    assert got[1].t == 40.0


def test_units(spark):
    df = spark.createDataFrame([(1003.4, 5.1, 2.7)], "p double, g double, w double")
    r = df.select(
        C.round1(C.relative_pressure("p")).alias("p"),
        C.round1(C.wind_kph("g")).alias("g"),
        C.round1(C.wind_kph("w")).alias("w"),
    ).first()
    assert (r.p, r.g, r.w) == (1013.0, 18.4, 9.7)


@pytest.mark.parametrize(
    "mid,marker,seq",
    [("message_7", "7", 7), ("a_b_c", "b", None), ("plain", None, None), ("m7", None, None),
     ("retry_7_message", "7", 7), ("a__b", "", None), ("message_99999999999999999999", "99999999999999999999", None)],
)
def test_message_marker(spark, mid, marker, seq):
    df = one_col(spark, [mid], "string")
    r = df.select(C.message_marker("x").alias("m"), C.marker_seq(C.message_marker("x")).alias("s")).first()
    assert (r.m, r.s) == (marker, seq)


def test_hour_ending(spark):
    df = spark.sql(
        "select * from values (timestamp'2026-03-31 10:00:00'), (timestamp'2026-03-31 10:59:59.999999'),"
        " (timestamp'2026-03-31 23:30:00') as t(x)"
    )
    got = [r[0].strftime("%Y-%m-%d %H:%M") for r in df.select(C.hour_ending("x")).collect()]
    assert got == ["2026-03-31 11:00", "2026-03-31 11:00", "2026-04-01 00:00"]


@pytest.mark.parametrize(
    "tenths,expect",
    [([23, 24], "2.4"), ([11, 36], "2.4"), ([11, 36, 25], "2.4"), ([10, 11, 11], "1.1"),
     ([], None), ([-23, -24], "-2.4"), ([3] * 7 + [4] * 3, "0.3")],
)
def test_half_up_mean(spark, tenths, expect):
    df = spark.createDataFrame([(t,) for t in tenths], "t long") if tenths else spark.sql(
        "select cast(null as long) t where false")
    r = df.agg(C.half_up_mean(F.sum("t"), F.count("t")).alias("m")).first()
    assert r.m == (Decimal(expect) if expect is not None else None)


def test_dew_point(spark):
    df = spark.createDataFrame([(20.0, 50), (15.0, 100), (10.0, 0), (None, 40)], "t double, h long")
    got = [r[0] for r in df.select(C.dew_point("t", "h")).collect()]
    assert abs(got[0] - 9.255) < 0.01
    assert abs(got[1] - 15.0) < 1e-9
    assert got[2] is None and got[3] is None
