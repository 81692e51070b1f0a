WITH eff AS (
  SELECT device_id, ts, arg_max(method, command_id) AS method
  FROM device_commands WHERE method IN ('start', 'stop') GROUP BY device_id, ts
),
gated AS (
  SELECT r.* FROM raw_readings r ASOF LEFT JOIN eff e ON r.device_id = e.device_id AND r.idx >= e.ts
  WHERE e.method IS DISTINCT FROM 'stop'
),
sent AS (SELECT * FROM gated WHERE status IS NOT NULL AND status.lost_connection = false AND hum_out IS NOT NULL AND temp_out IS NOT NULL AND hum_in IS NOT NULL AND temp_in IS NOT NULL AND abs_pressure IS NOT NULL AND wind_gust IS NOT NULL AND wind_ave IS NOT NULL AND wind_dir IS NOT NULL AND rain IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY idx, reading_id) - 1 AS n FROM sent
)
SELECT device_id, n, reading_id, 'message_' || n AS message_id, 'correlation_' || n AS correlation_id FROM numbered
