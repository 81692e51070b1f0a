"""Column expressions shared by batch and streaming plans."""

from anemo.functions.columns import (
    COMPASS_LABELS,
    TEMPERATURE_ALERT_C,
    SITE_PRESSURE_OFFSET_HPA,
    compass_point,
    dew_point,
    half_up_mean,
    hour_ending,
    hour_ending_local,
    marker_seq,
    message_marker,
    relative_pressure,
    round1,
    tenths,
    temperature_alert,
    utc_date,
    wind_kph,
)
