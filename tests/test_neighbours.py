"""Nearest stations against a search through all pairs, and the hourly comparison by hand."""

import math
import random

from anemo.operators.neighbours import nearest_stations, neighbour_check
from rows import T0

STATIONS = "device_id string, latitude double, longitude double"


def all_pairs(rows, k):
    placed = [r for r in rows if None not in r and abs(r[1]) <= 90 and abs(r[2]) <= 180]

    def apart(a, b):
        la, lb = math.radians(a[1]), math.radians(b[1])
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
        return round(2 * math.sqrt(h), 13)

    out = set()
    for a in placed:
        near = sorted((apart(a, b), b[0]) for b in placed if b[0] != a[0])
        out |= {(a[0], b) for _, b in near[:k]}
    return out


def test_nearest_among_crowded_lonely_and_stacked_stations(spark):
    rng = random.Random(3)
    where = [(52 + rng.gauss(0, 0.01), 13 + rng.gauss(0, 0.01)) for _ in range(250)]
    where += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    where += [(0.0, 0.0)] * 40 + [(90.0, 10.0), (90.0, -70.0), (-90.0, 0.0), (5.0, 180.0), (5.0, -180.0), (5.0, 179.9)]
    where += [(None, 3.0), (3.0, None), (91.0, 0.0), (0.0, 181.0)]
    rows = [(f"ws-{i:04d}", *at) for i, at in enumerate(where)]
    found = nearest_stations(spark.createDataFrame(rows, STATIONS)).collect()
    assert len(found) == len(set(found)) == 5 * (len(rows) - 4)
    assert {tuple(r) for r in found} == all_pairs(rows, 5)


def test_few_or_no_stations(spark):
    rows = [("a", 1.0, 1.0), ("b", 2.0, 2.0), ("c", -40.0, 100.0)]
    assert {tuple(r) for r in nearest_stations(spark.createDataFrame(rows, STATIONS)).collect()} == all_pairs(rows, 5)
    assert nearest_stations(spark.createDataFrame(rows[:1], STATIONS)).count() == 0
    assert nearest_stations(spark.createDataFrame([], STATIONS)).count() == 0


def test_hourly_temperature_beside_neighbours(spark):
    stations = spark.createDataFrame([("a", 1.0, 1.0), ("b", 2.0, 2.0), ("c", 3.0, 3.0), ("lost", None, None)], STATIONS)
    messages = spark.createDataFrame(
        [("a", T0, 10.0), ("a", T0, 20.0), ("b", T0, 30.0), ("c", T0, 40.0), ("lost", T0, 50.0), ("b", None, 60.0),
         ("a", T0.replace(hour=12), 5.0), ("b", T0.replace(hour=12), None)],
        "device_id string, enqueued_at timestamp, temp_out double",
    )
    found = {(r.device_id, r.hour_start.hour): tuple(r)[2:] for r in neighbour_check(messages, stations).collect()}
    assert found == {("a", 10): (15.0, 2, 35.0), ("b", 10): (30.0, 2, 27.5), ("c", 10): (40.0, 2, 22.5), ("a", 12): (5.0, 0, None)}
