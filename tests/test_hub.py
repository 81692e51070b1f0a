"""Hub envelope decoding and quarantine, on made-up deliveries."""

from datetime import timedelta

from pyspark.sql import functions as F

from rows import T0, envelope, envelope_frame
from anemo.operators import quality
from anemo.sources import hub


def test_decode_and_quarantine(spark):
    rows = [
        envelope(n=0, seqno=1, props={"temperatureAlert": "TRUE"}),
        envelope(n=1, seqno=2, props={}, device="ws-1"),
        envelope(n=2, seqno=3, props={"temperatureAlert": "yes"}),
        envelope(n=3, seqno=4, text=""),
        envelope(n=4, seqno=5, text="  "),
        envelope(n=5, seqno=6, text='{"deviceId": "ws-1","rec_time": "2026-03-30T20:0'),
        envelope(n=6, seqno=7, text='{"heartbeat": true, "uptime_s": 5}'),
        envelope(n=6, seqno=7, text='{"heartbeat": true, "uptime_s": 5}'),
    ]
    env = envelope_frame(spark, rows)
    dec = sorted((r.sequence_number, r.temperature_alert, r.seq) for r in hub.decode_messages(env).collect())
    assert dec == [(1, True, 0), (2, None, 1), (3, None, 2)]
    bad = sorted((r.sequence_number, r.reason) for r in hub.hub_bad_messages(env).collect())
    assert bad == [(4, "empty"), (5, "empty"), (6, "malformed"), (7, "not_reading")]


def test_dedupe_restarts_and_loss(spark):
    at = lambda m: T0 + timedelta(minutes=m)
    naive = lambda m: at(m).replace(tzinfo=None)
    first = "2026-03-30T20:00:00.000000"
    rows = [
        envelope(n=0, at=at(0), seqno=1, rain=1.0, rec=first),
        envelope(n=0, at=at(1), seqno=9, rain=1.0, rec=first),
        envelope(n=1, at=at(2), seqno=2, rain=1.1),
        envelope(n=3, at=at(3), seqno=3, rain=1.2),
        envelope(n=0, at=at(10), seqno=4, rain=5.0),
        envelope(n=1, at=at(11), seqno=5, rain=5.1),
        envelope(n=1, at=at(11), seqno=5, rain=5.1),
    ]
    env = envelope_frame(spark, rows)
    d = {(r.message_id, r.first_sequence_number): (r.deliveries, r.distinct_deliveries)
         for r in quality.dedupe_messages(env).collect()}
    assert d[("message_0", 1)] == (2, 2) and d[("message_1", 5)] == (2, 1) and len(d) == 5
    boots = quality.device_restarts(hub.decode_messages(env, keep_body=True)).first()
    assert (boots.boots, boots.first_boot_at, boots.last_boot_at) == (2, naive(0), naive(10))
    loss = sorted((r.boot, r.received, r.expected, r.lost) for r in quality.message_loss(env).collect())
    assert loss == [(1, 3, 4, 1), (2, 2, 2, 0)]


def test_whatever_reached_the_hub_is_not_lost(spark):
    # Made-up deliveries: of numbers 0 to 6 only 5 never arrived.
    at = lambda m: T0 + timedelta(minutes=m)
    unnumbered = list(envelope(n=4, at=at(4), seqno=4))
    unnumbered[1:3] = ["m4", None]
    rows = [
        envelope(n=0, at=at(0), seqno=0),
        envelope(n=1, at=at(1), seqno=1, text='{"heartbeat": true}'),
        envelope(n=2, at=at(2), seqno=2, text='{"deviceId": "ws-1","rec_ti'),
        envelope(n=3, at=at(3), seqno=3, text=""),
        tuple(unnumbered),
        # Sent before the restart, delivered two hours after it.
        envelope(n=6, at=at(130), seqno=9, rec="2026-03-30T20:06:00.000000"),
        envelope(n=0, at=at(10), seqno=7, rain=5.0),
        envelope(n=1, at=at(11), seqno=8, rain=5.0),
    ]
    loss = quality.message_loss(envelope_frame(spark, rows)).collect()
    assert sorted((r.boot, r.received, r.unnumbered, r.expected, r.lost) for r in loss) == [(1, 5, 1, 7, 1), (2, 2, 0, 2, 0)]


def test_only_one_complete_object_is_a_reading(spark):
    # Made-up bodies with text after the object.
    from anemo.sources.records import text_problem

    good = '{"rec_time": "2026-04-01T00:00:00.000000"}'
    rows = [(0, good), (1, good + " junk"), (2, good + good), (3, good + "}"), (4, f" {good} "), (5, f"{good},{good}")]
    df = spark.createDataFrame(rows, "n int, body string").select("n", text_problem(F.col("body"), "empty").alias("problem"))
    assert {r.n: r.problem for r in df.collect()} == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: None, 5: "malformed"}


def test_bodies_are_scanned_for_keys_once(spark):
    import contextlib
    import io

    env = spark.createDataFrame([(1, "{}")], "sequence_number int, body string")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        hub.bad_messages(env).explain()
    assert plan.getvalue().count("jsonObjectKeys") + plan.getvalue().count("json_object_keys") == 1
