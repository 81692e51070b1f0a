"""Scalar column helpers: unit conversions, labels, markers and hour labels.

All are native Spark expressions, so they stay inside whole-stage codegen and
work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Offset in hPa that the device adds to the station's absolute pressure to
# report relative (sea-level) pressure for its site.
SITE_PRESSURE_OFFSET_HPA = 9.6

# Outdoor temperature in degrees C above which a message carries an alert.
TEMPERATURE_ALERT_C = 40.0

# Compass labels of the wind-direction codes 0 to 15; code 0 is south.
COMPASS_LABELS = [
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
]

_M_S_TO_KM_H = 3.6

# Magnus-formula coefficients over water (dimensionless, degrees C) for the
# dew point from temperature and relative humidity.
MAGNUS_A = 17.62
MAGNUS_B = 243.12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(c: Column | str) -> Column:
    """Round to one decimal, half up on the double's decimal text.

    Spark's ``round`` goes through the shortest decimal representation, so
    0.35 gives 0.4 and 22.300000000000004 gives 22.3.
    """
    return F.round(_col(c), 1)


def relative_pressure(p: Column | str, offset: Column | float = SITE_PRESSURE_OFFSET_HPA) -> Column:
    """Absolute pressure plus the site offset in hPa (unrounded)."""
    off = offset if isinstance(offset, Column) else F.lit(float(offset))
    return _col(p) + off


def wind_kph(v: Column | str) -> Column:
    """Wind speed from m/s to km/h (unrounded)."""
    return _col(v) * F.lit(_M_S_TO_KM_H)


def compass_point(code: Column | str, unknown: str | None = None) -> Column:
    """Compass label of a direction code 0-15; other codes give ``unknown``."""
    c = _col(code)
    label = F.when(
        c.between(0, 15), F.get(F.array(*[F.lit(x) for x in COMPASS_LABELS]), c.cast("int"))
    )
    return label if unknown is None else F.coalesce(label, F.lit(unknown))


def dew_point(temp: Column | str, humidity: Column | str) -> Column:
    """Dew point in degrees C from temperature (C) and relative humidity (%), Magnus formula.

    Null when humidity is not positive or either input is null.
    """
    t = _col(temp)
    rh = _col(humidity).cast("double")
    gamma = F.log(rh / 100.0) + F.lit(MAGNUS_A) * t / (F.lit(MAGNUS_B) + t)
    return F.when(rh > 0, F.lit(MAGNUS_B) * gamma / (F.lit(MAGNUS_A) - gamma))


def temperature_alert(temp: Column | str, threshold: float = TEMPERATURE_ALERT_C) -> Column:
    """True when the unrounded temperature is strictly above the threshold."""
    return _col(temp) > F.lit(float(threshold))


def message_marker(message_id: Column | str) -> Column:
    """Second '_'-separated token of a message id as text, null if absent."""
    return F.get(F.split(_col(message_id), "_", -1), 1)


def marker_seq(marker: Column | str) -> Column:
    """The marker as a long when it is one or more ASCII digits, else null."""
    m = _col(marker)
    return F.when(m.rlike("^[0-9]+$"), m.try_cast(T.LongType()))


def hour_ending(ts: Column | str) -> Column:
    """End of the UTC hour holding an instant: 10:00:00 and 10:59:59 give 11:00."""
    return F.date_trunc("hour", _col(ts)) + F.expr("INTERVAL 1 HOUR")


def hour_ending_local(ts: Column | str) -> Column:
    """End of the wall-clock hour holding a local (timestamp_ntz) time."""
    return (F.date_trunc("hour", _col(ts)) + F.expr("INTERVAL 1 HOUR")).cast(T.TimestampNTZType())


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_col(ts))


def tenths(c: Column | str) -> Column:
    """A one-decimal value as a whole number of tenths (a long)."""
    return F.round(_col(c).cast("double") * 10).cast("long")


def half_up_mean(total_tenths: Column, count: Column) -> Column:
    """Mean of one-decimal values from their sum in tenths and their count.

    Integer arithmetic rounds half away from zero exactly, whatever the count,
    and returns decimal(10,1); a zero count gives null.
    """
    num = F.abs(total_tenths) * 2 + count
    den = count * 2
    q = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.when(total_tenths < 0, -q).otherwise(q)
    return F.when(count > 0, (signed.cast("decimal(20,0)") / F.lit(10)).cast("decimal(10,1)"))
