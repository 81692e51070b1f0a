"""Continuous queries over made-up deliveries landed as files, checked against batch."""

import os
import random
import time
from datetime import timedelta

from pyspark.sql import functions as F

from rows import T0, envelope, envelope_frame
from anemo.operators import serving, summary
from anemo.sources import hub
from anemo.streaming import queries as sq

_tick = [0]


def land(spark, folder, rows):
    """Write one file of envelopes into the landing folder, newer than the ones before."""
    path = os.path.join(folder, f"batch-{_tick[0]:04d}")
    envelope_frame(spark, rows).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.startswith("part-"):
            os.rename(os.path.join(path, name), os.path.join(folder, f"{_tick[0]:04d}.parquet"))
    stamp = time.time() - 10_000 + _tick[0]
    os.utime(os.path.join(folder, f"{_tick[0]:04d}.parquet"), (stamp, stamp))
    _tick[0] += 1


def deliveries(start, count, device="ws-1", part=0, step=7):
    out = []
    for i in range(start, start + count):
        out.append(envelope(device=device, n=i, at=T0 + timedelta(minutes=step * i), part=part, seqno=i,
                            temp=35.0 + (i % 9), rain=round(100 + 0.1 * (i // 3), 1)))
    return out


def bad(start):
    return [envelope(n=start, seqno=10_000 + start, text='{"heartbeat": true}'),
            envelope(n=start + 1, seqno=10_001 + start, text="{\"deviceId\": \"ws-1\",\"rec")]


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    first = deliveries(0, 20) + bad(0)
    second = deliveries(20, 20) + deliveries(0, 3) + bad(2)
    land(spark, landing, first)
    land(spark, landing, deliveries(40, 5, device="ws-2"))
    out, quarantine, ck = (os.path.join(tmp_dir, x) for x in ("out", "bad", "ck"))
    for q in sq.start_ingest(sq.read_envelopes(spark, landing, max_files_per_trigger=1), out, quarantine, ck,
                             available_now=True):
        q.awaitTermination()
    land(spark, landing, second)
    for q in sq.start_ingest(sq.read_envelopes(spark, landing, max_files_per_trigger=1), out, quarantine, ck,
                             available_now=True):
        q.awaitTermination()
    everything = envelope_frame(spark, first + deliveries(40, 5, device="ws-2") + second)
    cols = ["device_id", "message_id", "sequence_number", "enqueued_at", "temp_out", "rain_total"]
    assert rows_of(spark.read.parquet(out), cols) == rows_of(hub.decode_messages(everything), cols)
    assert spark.read.parquet(quarantine).count() == 4


def test_hourly_stream_equals_batch(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    a, b = deliveries(0, 25), deliveries(25, 25) + deliveries(0, 10, device="ws-2", part=1)
    land(spark, landing, a)
    land(spark, landing, b)
    # Made-up closing delivery a day later: moves the watermark past every real hour.
    land(spark, landing, [envelope(device="closing", n=0, at=T0 + timedelta(days=2), part=3, seqno=0)])
    out, ck = os.path.join(tmp_dir, "hourly"), os.path.join(tmp_dir, "ck")
    stream = sq.hourly_stream(hub.decode_messages(sq.read_envelopes(spark, landing, max_files_per_trigger=1)))
    sq.start_append(stream, out, ck, available_now=True).awaitTermination()
    batch = summary.hourly_summary(hub.decode_messages(envelope_frame(spark, a + b)))
    cols = batch.columns
    assert rows_of(spark.read.parquet(out), cols) == rows_of(batch, cols)


def test_rain_windows_stream_matches_brute_force(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    rows = deliveries(0, 30)
    land(spark, landing, rows)
    land(spark, landing, [envelope(device="closing", n=0, at=T0 + timedelta(days=2), seqno=0)])
    out, ck = os.path.join(tmp_dir, "rain"), os.path.join(tmp_dir, "ck")
    stream = sq.rain_windows_stream(hub.decode_messages(sq.read_envelopes(spark, landing, max_files_per_trigger=1)))
    sq.start_append(stream, out, ck, available_now=True).awaitTermination()
    got = {(r.window_start, r.rain_mm, r.readings) for r in spark.read.parquet(out).collect()}
    pts = [(T0 + timedelta(minutes=7 * i), round(100 + 0.1 * (i // 3), 1)) for i in range(30)]
    want = set()
    first = min(p[0] for p in pts) - timedelta(hours=1)
    start = first.replace(minute=(first.minute // 5) * 5, second=0)
    while start <= max(p[0] for p in pts):
        inside = [r for t, r in pts if start <= t < start + timedelta(hours=1)]
        if inside:
            want.add((start.replace(tzinfo=None), max(inside) - min(inside), len(inside)))
        start += timedelta(minutes=5)
    assert {(w, round(m, 6), n) for w, m, n in got} == {(w, round(m, 6), n) for w, m, n in want}


def test_live_tiles_ignore_older_late_reading(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    land(spark, landing, [envelope(n=1, at=T0 + timedelta(minutes=50), seqno=2, temp=20.0, rain=5.0),
                          envelope(n=0, at=T0, seqno=1, temp=10.0, rain=1.0, device="ws-9")])
    land(spark, landing, [envelope(n=0, at=T0 + timedelta(minutes=20), seqno=1, temp=15.0, rain=4.0)])
    out, ck = os.path.join(tmp_dir, "tiles"), os.path.join(tmp_dir, "ck")
    readings = hub.decode_messages(sq.read_envelopes(spark, landing, max_files_per_trigger=1))
    sq.start_live_tiles(readings, out, ck, available_now=True).awaitTermination()
    tiles = {r.device_id: r for r in sq.current_tiles(spark, out).collect()}
    assert (tiles["ws-1"].temp_out, tiles["ws-1"].rain_last_hour) == (20.0, 1.0)
    assert tiles["ws-9"].rain_last_hour == 0.0


def test_live_tiles_equal_the_batch_report(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    rng = random.Random(4)
    rows, rain = [], 100.0
    for n in range(400):
        # The counter rises, and now and then starts again from a low value.
        rain = rng.choice([0.0, 3.0]) if rng.random() < 0.02 else round(rain + rng.choice([0, 0, 0.3]), 1)
        device = "busy" if rng.random() < 0.8 else f"ws-{rng.randrange(4)}"
        rows.append(envelope(device=device, n=n, at=T0 + timedelta(seconds=37 * n), seqno=n, temp=float(n % 30), rain=rain))
    late = sorted(rows, key=lambda r: (rows.index(r) // 100 + (rng.random() < 0.2), rng.random()))
    for k in range(0, 400, 100):
        land(spark, landing, late[k : k + 100])
    out, ck = os.path.join(tmp_dir, "tiles"), os.path.join(tmp_dir, "ck")
    readings = hub.decode_messages(sq.read_envelopes(spark, landing, max_files_per_trigger=1))
    sq.start_live_tiles(readings, out, ck, available_now=True).awaitTermination()
    batch = serving.live_tiles(hub.decode_messages(envelope_frame(spark, rows)))
    tiles = sq.current_tiles(spark, out)
    assert rows_of(tiles, tiles.columns) == rows_of(batch, tiles.columns)
    # Several tasks share the busy device, and none keeps every reading.
    shares = spark.read.parquet(out).where("device_id = 'busy'")
    assert shares.select("share").distinct().count() == sq.TILE_SHARES
    assert shares.agg(F.max(F.size("lows") + F.size("highs"))).first()[0] < 60


def test_outages_are_reported_while_they_last_and_only_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(tmp_dir, "presence"), os.path.join(tmp_dir, "ck")
    at = lambda hours: T0 + timedelta(hours=hours)
    heard = []

    def outages(*signs):
        rows = [envelope(device=device, n=k, at=at(hours), seqno=len(heard) + k) for k, (device, hours) in enumerate(signs)]
        heard.extend(signs)
        land(spark, landing, rows)
        sq.start_presence(sq.read_envelopes(spark, landing, max_files_per_trigger=1), out, ck, available_now=True).awaitTermination()
        found = sorted(tuple(r) for r in sq.current_outages(spark, out).select(
            "device_id", *[F.round((F.unix_micros(c) - F.unix_micros(F.lit(T0))) / 3.6e9, 3) for c in ("silent_from", "silent_until")]).collect())
        want = []
        for device in {d for d, _ in heard}:
            times = sorted({h for d, h in heard if d == device})
            want += [(device, a, b) for a, b in zip(times, times[1:]) if b - a >= 2]
            want += [(device, times[-1], None)] * (max(h for _, h in heard) - times[-1] >= 2)
        assert found == sorted(want)
        return found

    assert outages(("a", 0.0), ("b", 0.0), ("b", 1.5), ("b", 2.0)) == [("a", 0.0, None)]
    # Silences of exactly two hours count; a's ends here.
    assert outages(("a", 4.0), ("b", 3.999), ("a", 4.0)) == [("a", 0.0, 4.0)]
    # A message that arrives late splits a silence that was reported, and then fills it.
    assert outages(("a", 2.0), ("c", 9.0)) == [("a", 0.0, 2.0), ("a", 2.0, 4.0), ("a", 4.0, None), ("b", 3.999, None)]
    assert outages(("a", 1.0), ("a", 3.0)) == [("a", 4.0, None), ("b", 3.999, None)]


def test_scoring_stream_writes_each_batch_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    land(spark, landing, deliveries(0, 12))
    models = spark.createDataFrame([
        (1, T0 - timedelta(days=1), 0.0, 0.0, 0.0, 0.0, 15.0, 70.0, 1013.0),
        (2, T0 + timedelta(minutes=40), 1.0, 0.0, 0.0, 0.0, 15.0, 70.0, 1013.0),
    ], "model_version long, valid_from timestamp, intercept double, coef_temp_out double, coef_hum_out double,"
       " coef_abs_pres double, center_temp_out double, center_hum_out double, center_abs_pres double")
    out, ck = os.path.join(tmp_dir, "scored"), os.path.join(tmp_dir, "ck")
    for _ in range(2):
        readings = hub.decode_messages(sq.read_envelopes(spark, landing))
        sq.start_scoring(readings, models, out, ck, available_now=True).awaitTermination()
    scored = spark.read.parquet(out)
    assert scored.count() == 12
    versions = dict(scored.groupBy("model_version").count().collect())
    assert versions == {1: 6, 2: 6}
    assert scored.where(F.col("model_version") == 1).agg(F.max("rain_probability")).first()[0] == 50.0
    # A second stream into the same table, with its own checkpoint, numbers its batches from 0 too.
    readings = hub.decode_messages(sq.read_envelopes(spark, landing))
    sq.start_scoring(readings, models, out, os.path.join(tmp_dir, "other"), available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 24


def test_stateful_streams_carry_on_after_a_restart(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)

    def run(name):
        """Start each stream on what has landed, stop when it is read, and return the outputs so far."""
        readings = hub.decode_messages(sq.read_envelopes(spark, landing, max_files_per_trigger=1))
        at = lambda kind: os.path.join(tmp_dir, name, kind)
        for q in [
            sq.start_append(sq.hourly_stream(readings), at("hourly"), at("ck-hourly"), available_now=True),
            sq.start_append(sq.rain_windows_stream(readings), at("rain"), at("ck-rain"), available_now=True),
            sq.start_live_tiles(readings, at("tiles"), at("ck-tiles"), available_now=True),
        ]:
            q.awaitTermination()
        frames = [spark.read.parquet(at("hourly")), spark.read.parquet(at("rain")), sq.current_tiles(spark, at("tiles"))]
        return [rows_of(f, f.columns) for f in frames]

    # The stop falls inside an hour, so its summary needs readings from before and after.
    land(spark, landing, deliveries(0, 25))
    run("stopped")
    land(spark, landing, deliveries(25, 25))
    land(spark, landing, [envelope(device="closing", n=0, at=T0 + timedelta(days=2), part=3, seqno=0)])
    hourly, rain, tiles = run("stopped")
    assert [hourly, rain, tiles] == run("unbroken")
    batch = summary.hourly_summary(hub.decode_messages(envelope_frame(spark, deliveries(0, 50))))
    assert hourly == rows_of(batch, batch.columns) and rain and len(tiles) == 2
