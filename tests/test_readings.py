"""Reading rules on hand-made rows."""

from datetime import timedelta

from pyspark.sql import functions as F

from rows import T0, commands_frame, raw_frame, raw_row
from anemo.operators import readings as rd
from anemo.sources.hub import decode_messages


def test_rejection_reasons_in_order(spark):
    rows = [
        raw_row(rid=1),
        raw_row(rid=2, lost=True, hum_out=None),
        raw_row(rid=3, lost=None),
        raw_row(rid=4, status=False),
        raw_row(rid=5, hum_out=None),
        raw_row(rid=6, wind_dir=16),
        raw_row(rid=6, wind_dir=16),
    ]
    raw = raw_frame(spark, rows)
    rejected = {r.reading_id: r.reason for r in rd.rejected_readings(raw).collect()}
    assert rejected == {2: "lost_connection", 3: "no_data", 4: "no_data", 5: "null_measure"}
    valid = sorted(r.reading_id for r in rd.valid_readings(raw).collect())
    assert valid == [1, 6, 6]
    assert rd.valid_readings(raw).count() + rd.rejected_readings(raw).count() == raw.count()


def test_convert_reading(spark):
    raw = raw_frame(spark, [raw_row(temp_out=40.04, wind_dir=16, rain=0.35)])
    r = rd.convert_readings(raw).first()
    assert (r.abs_pres, r.wind_gust, r.wind_avg) == (1013.0, 18.4, 9.7)
    assert (r.temp_out, r.temperature_alert, r.wind_pos, r.rain_total) == (40.0, True, None, 0.4)


def test_gate_by_commands(spark):
    ts = lambda h, m: T0.replace(hour=h, minute=m)
    cmds = commands_frame(spark, [
        ("ws-1", 1, ts(10, 0), "stop"), ("ws-1", 2, ts(10, 5), "reboot"), ("ws-1", 3, ts(10, 10), "start"),
        ("ws-1", 4, ts(11, 0), "Stop"), ("ws-1", 5, ts(12, 0), "start"), ("ws-1", 6, ts(12, 0), "stop"),
        ("ws-2", 7, ts(9, 0), "stop"), ("ws-2", 8, ts(9, 0), "start"),
    ])
    raw = raw_frame(spark, [
        raw_row(rid=1, idx=ts(9, 59)), raw_row(rid=2, idx=ts(10, 0)), raw_row(rid=3, idx=ts(10, 6)),
        raw_row(rid=4, idx=ts(10, 10)), raw_row(rid=5, idx=ts(11, 30)), raw_row(rid=6, idx=ts(12, 0)),
        raw_row(device="ws-2", rid=7, idx=ts(9, 0)), raw_row(device="ws-3", rid=8, idx=ts(9, 0)),
    ])
    kept = sorted(r.reading_id for r in rd.gate_readings(raw, cmds).collect())
    assert kept == [1, 4, 5, 7, 8]
    periods = sorted((r.device_id, r.stop_command_id, r.resumed_at is None) for r in
                     rd.command_switch_periods(cmds).collect())
    assert periods == [("ws-1", 1, False), ("ws-1", 6, True), ("ws-2", 7, False)]


def test_gate_with_thousands_of_stop_periods_on_one_device(spark):
    # Off during every odd minute, on during every even one.
    cmds = commands_frame(spark, [("ws-1", m, T0 + timedelta(minutes=m), "stop" if m % 2 else "start")
                                  for m in range(6000)])
    raw = raw_frame(spark, [raw_row(rid=m, idx=T0 + timedelta(minutes=m, seconds=30)) for m in range(0, 6000, 7)])
    kept = sorted(r.reading_id for r in rd.gate_readings(raw, cmds).collect())
    assert kept == list(range(0, 6000, 14))
    assert "device_id" in raw.columns and rd.gate_readings(raw, cmds).columns == raw.columns


def test_gate_over_long_and_open_periods(spark):
    ts = lambda d, h: T0 + timedelta(days=d, hours=h)
    cmds = commands_frame(spark, [("ws-1", 1, ts(0, 1), "stop"), ("ws-1", 2, ts(2, 5), "start"),
                                  ("ws-1", 3, ts(3, 0), "stop")])
    raw = raw_frame(spark, [raw_row(rid=i, idx=ts(0, 0) + timedelta(hours=3 * i)) for i in range(40)])
    assert sorted(r.reading_id for r in rd.gate_readings(raw, cmds).collect()) == [0] + list(range(18, 24))


def test_numbering_skips_dropped_and_counts_copies(spark):
    raw = raw_frame(spark, [
        raw_row(rid=1, idx=T0), raw_row(rid=2, idx=T0 + timedelta(minutes=1), lost=True),
        raw_row(rid=3, idx=T0 + timedelta(minutes=2)), raw_row(rid=3, idx=T0 + timedelta(minutes=2)),
        raw_row(rid=4, idx=T0 + timedelta(minutes=3)),
    ])
    out = rd.number_messages(rd.valid_readings(raw)).orderBy("n").collect()
    assert [(r.n, r.reading_id, r.message_id) for r in out] == [
        (0, 1, "message_0"), (1, 3, "message_1"), (2, 3, "message_2"), (3, 4, "message_3")]


def test_encode_then_decode_gives_converted_values(spark):
    raw = raw_frame(spark, [raw_row(rid=i, idx=T0 + timedelta(minutes=i), temp_out=39.96 + i * 0.05,
                                    wind_dir=i % 18, hum_out=50 + i) for i in range(6)])
    conv = rd.convert_readings(raw)
    enc = rd.encode_messages(conv)
    env = enc.select(
        "device_id", "message_id", "correlation_id", F.lit(T0).alias("enqueued_at"),
        F.lit(0).alias("partition_id"), F.col("reading_id").alias("sequence_number"),
        F.create_map(F.lit("temperatureAlert"), F.col("temperature_alert")).alias("properties"), "body")
    dec = {r.sequence_number: r for r in decode_messages(env).collect()}
    for c in conv.collect():
        d = dec[c.reading_id]
        assert (d.temp_out, d.hum_out, d.abs_pres, d.wind_gust, d.wind_avg, d.rain_total, d.rec_time) == (
            c.temp_out, c.hum_out, c.abs_pres, c.wind_gust, c.wind_avg, c.rain_total, c.rec_time)
        assert d.wind_pos == (c.wind_pos or "None")
        assert d.temperature_alert == c.temperature_alert


def test_sample_readings_first_per_period(spark):
    raw = raw_frame(spark, [raw_row(rid=i, idx=T0 + timedelta(seconds=100 * i), lost=(i % 2 == 1))
                            for i in range(7)] + [raw_row(rid=0, idx=T0)])
    got = sorted((r.bucket_start.minute, r.reading_id) for r in rd.sample_readings(raw, 300).collect())
    assert got == [(0, 0), (5, 3), (10, 6)]


def test_rain_counter_resets_and_clock_skew(spark):
    rains = [100.0, 100.5, 100.5, 0.0, 0.2, None, 0.1]
    raw = raw_frame(spark, [raw_row(rid=i, idx=T0 + timedelta(hours=5 * i), rain=r) for i, r in enumerate(rains)])
    resets = sorted((r.reading_id, r.rain_before, r.rain_after) for r in rd.rain_counter_resets(raw).collect())
    assert resets == [(3, 100.5, 0.0), (6, 0.2, 0.1)]
    stations = spark.createDataFrame([("ws-1", 590)], "device_id string, utc_offset_minutes int")
    skew = rd.clock_skew(raw, stations).first()
    assert (skew.readings, skew.skew_median_s, skew.skew_min_s) == (7, 600.0, 600.0)
