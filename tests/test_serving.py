"""Serving views: laws over the fixture tables and hand-made cases."""

import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from rows import T0, envelope, envelope_frame
from anemo.operators import quality, readings, scoring, serving
from anemo.plans import folder_jobs as fj
from anemo.schemas import RAIN_MODEL
from anemo.sources import hub
from anemo.sources.tables import table


def test_daily_rain_is_sum_of_hours(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    hours = serving.rollup(table(spark, folder, "hourly_serving"), "hour")
    days = serving.rollup(table(spark, folder, "hourly_serving"), "day")
    per_day = hours.groupBy("deviceID", F.date_trunc("day", "period_start").cast("timestamp_ntz").alias("p")).agg(
        F.sum("rainfall").alias("r"))
    joined = days.join(per_day, (days.deviceID == per_day.deviceID) & (days.period_start == per_day.p))
    assert joined.where(~F.col("rainfall").eqNullSafe(F.col("r"))).count() == 0
    assert joined.count() == days.count()


def test_wind_rose_shares_sum_to_one(spark, data_dir):
    rose = fj.wind_rose_daily(spark, os.path.join(data_dir, "sf0.001"))
    sums = rose.groupBy("device_id", "day").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_merge_is_idempotent(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    serving_rows = table(spark, folder, "hourly_serving")
    new = fj.hourly_summary(spark, folder)
    once = serving.merge_serving(serving_rows, new)
    twice = serving.merge_serving(once, new)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert serving.new_hours(new, once).count() == 0


def test_live_tile_takes_latest_and_its_hour(spark):
    at = lambda m: T0 + timedelta(minutes=m)
    env = envelope_frame(spark, [
        envelope(n=0, at=at(0), seqno=1, rain=1.0, temp=10.0),
        envelope(n=1, at=at(30), seqno=2, rain=1.5, temp=11.0),
        envelope(n=2, at=at(61), seqno=3, rain=2.5, temp=12.0),
        envelope(n=3, at=at(90), seqno=4, rain=None, temp=13.0, device="ws-2"),
    ])
    reads = hub.distinct_deliveries(hub.decode_messages(env))
    tiles = {r.device_id: r for r in serving.live_tiles(reads).collect()}
    assert (tiles["ws-1"].temp_out, tiles["ws-1"].rain_last_hour) == (12.0, 1.0)
    assert tiles["ws-2"].rain_last_hour is None
    rlh = {r.sequence_number: r.rain_last_hour for r in serving.rain_last_hour(reads).collect()}
    assert rlh == {1: 0.0, 2: 0.5, 3: 1.0}


def test_temperature_episodes(spark):
    at = lambda m: T0 + timedelta(minutes=m)
    temps = [39.0, 41.0, 42.5, 40.0, 41.0, None, 43.0, 39.9]
    env = envelope_frame(spark, [envelope(n=i, at=at(i), seqno=i, temp=t) for i, t in enumerate(temps)])
    ep = sorted((r.readings, r.temp_max) for r in
                quality.temperature_alert_episodes(hub.decode_messages(env)).collect())
    assert ep == [(2, 42.5), (2, 43.0)]


def test_quantiles_within_allowed_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.device_id, r.day): r for r in fj.daily_temperature_quantiles(spark, folder).collect()}
    valid = readings.valid_readings(table(spark, folder, "raw_readings")).dropDuplicates(["reading_id"])
    groups = {}
    for r in valid.select("device_id", F.to_date("idx").alias("day"), "temp_out").collect():
        groups.setdefault((r.device_id, r.day), []).append(r.temp_out)

    def exact(vals, q):
        vals = sorted(vals)
        need = q * len(vals)
        for v in vals:
            if sum(1 for x in vals if x <= v) >= need:
                return v
        return vals[-1]

    assert set(got) == set(groups)
    for key, vals in groups.items():
        row = got[key]
        assert row.readings == len(vals)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo, hi = exact(vals, max(q - 0.01, 0)), exact(vals, min(q + 0.01, 1))
            assert v in vals and lo <= v <= hi
            if len(vals) < 100:
                assert v == exact(vals, q)


def test_rain_model_fit_learns_humidity(spark):
    rows = []
    base = datetime(2026, 3, 27, tzinfo=timezone.utc)
    for d in range(4):
        rain = 0.0
        for h in range(120):
            wet = (h // 6 + d) % 2 == 0
            for m in (0, 20, 40):
                if wet:
                    rain += 0.2
                rows.append(envelope(device=f"ws-{d}", n=h * 3 + m, at=base + timedelta(hours=h, minutes=m),
                                     seqno=h * 3 + m // 20, part=d, hum=90 if wet else 40, rain=round(rain, 1)))
    msgs = hub.decode_messages(envelope_frame(spark, rows))
    model = scoring.fit_rain_model(msgs, 9, base)
    m = model.first()
    assert m.model_version == 9 and m.coef_hum_out > 0
    scored = scoring.rain_probability(msgs, model)
    by_hum = {r.hum_out: r.p for r in scored.groupBy("hum_out").agg(F.avg("rain_probability").alias("p")).collect()}
    assert by_hum[90] > 50 > by_hum[40]

    # On later hours than it was fitted on; half of them are rainy, so a constant guess scores 0.25.
    cut = base + timedelta(hours=72)
    fitted = scoring.fit_rain_model(msgs.where(F.col("enqueued_at") < cut), 9, cut)
    judged = scoring.rain_model_backtest(msgs.where(F.col("enqueued_at") >= cut), fitted).first()
    assert judged.examples > 100 and judged.brier_score < 0.2


def test_rain_probability_uses_version_in_force(spark):
    models = spark.createDataFrame([
        (1, T0, 0.0, 0.0, 0.0, 0.0, 15.0, 70.0, 1013.0),
        (2, T0 + timedelta(hours=1), 1.0, 0.0, 0.0, 0.0, 15.0, 70.0, 1013.0),
    ], "model_version long, valid_from timestamp, intercept double, coef_temp_out double, coef_hum_out double,"
       " coef_abs_pres double, center_temp_out double, center_hum_out double, center_abs_pres double")
    env = envelope_frame(spark, [envelope(n=i, at=T0 + timedelta(minutes=50 * i - 10), seqno=i) for i in range(3)])
    got = sorted(((r.model_version, r.rain_probability) for r in
                  scoring.rain_probability(hub.decode_messages(env), models).collect()),
                 key=lambda x: -1 if x[0] is None else x[0])
    assert got[0] == (None, None) and got[1] == (1, 50.0) and got[2][0] == 2 and abs(got[2][1] - 73.1058) < 1e-3


def test_of_versions_valid_from_one_instant_the_greatest_is_in_force(spark):
    env = envelope_frame(spark, [envelope(n=0, at=T0 + timedelta(minutes=1), seqno=0)])
    for n in (2, 200):
        rows = [(v, T0, float(v), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for v in range(1, n + 1)]
        got = scoring.rain_probability(hub.decode_messages(env), spark.createDataFrame(rows, RAIN_MODEL)).first()
        assert got.model_version == n


def test_each_body_is_parsed_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (fj.rain_probability, fj.rain_last_hour, fj.late_arrivals):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        # Jobs that stage their readings parse them before this plan.
        assert plan.count("from_json") <= 1


def test_backtest_counts_and_scores(spark):
    # One device, a reading an hour; it rains in hours 2 and 3, and the counter is reset in hour 4.
    rain = [1.0, 1.0, 1.5, 2.0, 0.0, 0.0]
    env = envelope_frame(spark, [envelope(n=i, at=T0 + timedelta(hours=i), seqno=i, rain=r) for i, r in enumerate(rain)])
    even = (1, T0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    models = spark.createDataFrame([even], RAIN_MODEL)
    got = scoring.rain_model_backtest(hub.decode_messages(env), models).first()
    assert tuple(got) == (1, 5, 2, 50.0, 0.25)
    none = scoring.rain_model_backtest(hub.decode_messages(env.limit(0)), models).first()
    assert tuple(none) == (1, 0, 0, None, None)


def test_trailing_hour_of_a_busy_device_matches_brute_force(spark):
    # Readings down to the microsecond, with equal times and ones exactly an hour apart.
    rnd = random.Random(5)
    micros = [rnd.randrange(3 * 3_600_000_000) for _ in range(400)]
    micros += [m + 3_600_000_000 for m in micros[:60]] + micros[:20]
    rain = [round(rnd.random() * 50, 1) for _ in micros]
    rows = [("ws-1", T0 + timedelta(microseconds=m), 0, i, r) for i, (m, r) in enumerate(zip(micros, rain))]
    df = spark.createDataFrame(
        rows, "device_id string, enqueued_at timestamp, partition_id int, sequence_number long, rain_total double")
    got = {r.sequence_number: r.rain_last_hour for r in serving.rain_last_hour(df).collect()}
    for i, m in enumerate(micros):
        hour = [r for other, r in zip(micros, rain) if m - 3_600_000_000 <= other <= m]
        assert got.pop(i) == max(hour) - min(hour)
    assert not got
