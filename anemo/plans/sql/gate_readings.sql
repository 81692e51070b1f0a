WITH eff AS (
  SELECT device_id, ts, arg_max(method, command_id) AS method
  FROM device_commands WHERE method IN ('start', 'stop') GROUP BY device_id, ts
),
gated AS (
  SELECT r.* FROM raw_readings r ASOF LEFT JOIN eff e ON r.device_id = e.device_id AND r.idx >= e.ts
  WHERE e.method IS DISTINCT FROM 'stop'
)
SELECT * FROM gated
