"""Small made-up rows in the project's schemas, for tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from anemo.schemas import COMMAND, ENVELOPE, RAW_READING

UTC = timezone.utc
T0 = datetime(2026, 3, 30, 10, 0, tzinfo=UTC)


def raw_row(device="ws-1", rid=1, idx=T0, lost=False, status=True, **measures):
    values = dict(hum_out=60, temp_out=20.0, hum_in=45, temp_in=21.0, abs_pressure=1003.4,
                  wind_gust=5.1, wind_ave=2.7, wind_dir=8, rain=100.0)
    values.update(measures)
    rec = (idx + timedelta(hours=10)).replace(tzinfo=None)
    st = {"lost_connection": lost, "rain_overflow": False} if status else None
    return (device, rid, idx, rec, st, values["hum_out"], values["temp_out"], values["hum_in"],
            values["temp_in"], values["abs_pressure"], values["wind_gust"], values["wind_ave"],
            values["wind_dir"], values["rain"])


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_READING)


def commands_frame(spark, rows):
    """rows: (device, command_id, ts, method)."""
    return spark.createDataFrame([(d, c, t, m, None) for d, c, t, m in rows], COMMAND)


def body(device="ws-1", rec="2026-03-30T20:00:00.000000", temp=20.0, hum=60, pres=1013.0, gust=18.4,
         wind=9.7, direction=8, pos="N", rain=100.0):
    import json

    return json.dumps({"deviceId": device, "rec_time": rec, "hum_out": hum, "temp_out": temp, "hum_in": 45,
                       "temp_in": 21.0, "abs_pres": pres, "wind_gust": gust, "wind_avg": wind,
                       "wind_dir": direction, "wind_pos": pos, "rain_total": rain})


def envelope(device="ws-1", n=0, at=T0, part=0, seqno=0, props=None, text=None, **kw):
    kw.setdefault("rec", (at + timedelta(hours=10)).strftime("%Y-%m-%dT%H:%M:%S.%f"))
    return (device, f"message_{n}", f"correlation_{n}", at, part, seqno,
            props if props is not None else {"temperatureAlert": "false"},
            text if text is not None else body(device=device, **kw))


def envelope_frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)
