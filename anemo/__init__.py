"""anemo: weather-station telemetry analytics on Spark.

Raw station readings are validated, converted, numbered and encoded as hub
messages; hub envelopes and the hour-partitioned JSON archive are decoded back
to typed messages; hourly summaries, calendar roll-ups, live tiles and rain
scores are computed as Spark DataFrame plans, in batch and as Structured
Streaming queries.

Every function takes and returns DataFrames (or Columns) and leaves planning
to Catalyst.  Sessions should run with ``spark.sql.session.timeZone=UTC``;
:func:`anemo.session.configure` sets it.
"""

__version__ = "0.1.0"
