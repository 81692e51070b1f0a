"""Percentiles from stored sketches, checked against all readings."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from anemo.operators.climate import period_temperature_quantiles, temperature_hours

START = datetime(2026, 2, 27)
SCHEMA = "device_id string, rec_time timestamp_ntz, enqueued_at timestamp, temp_out double"


def test_percentiles_stay_within_two_percent_of_the_exact_ranks(spark, tmp_dir):
    rng = random.Random(3)
    rows = [("busy", START + timedelta(seconds=20 * n), round(rng.gauss(10, 8), 1)) for n in range(30_000)]
    rows += [("rare", START + timedelta(hours=9 * n), float(n)) for n in range(12)]
    frame = [(d, t, t.replace(tzinfo=timezone.utc), v) for d, t, v in rows]
    # A null value, and a clock that was not set.
    frame += [("busy", START, START.replace(tzinfo=timezone.utc), None), ("rare", datetime(2000, 1, 1), START.replace(tzinfo=timezone.utc), 99.0)]
    temperature_hours(spark.createDataFrame(frame, SCHEMA)).write.parquet(f"{tmp_dir}/hours")
    want = defaultdict(list)
    for device, t, value in rows:
        day = t.date()
        for period, first in [("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))]:
            want[device, period, first].append(value)
    got = period_temperature_quantiles(spark.read.parquet(f"{tmp_dir}/hours")).collect()
    assert {(r.device_id, r.period, r.period_start): r.readings for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        values = sorted(want[r.device_id, r.period, r.period_start])
        exact = lambda q: values[max(0, math.ceil(min(q, 1) * len(values) - 1e-9) - 1)]
        for q, value in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert exact(q - 0.02) <= value <= exact(q + 0.02)


def test_no_hours_give_no_percentiles(spark):
    assert period_temperature_quantiles(temperature_hours(spark.createDataFrame([], SCHEMA))).count() == 0
