WITH eff AS (
  SELECT device_id, command_id, ts, method,
         row_number() OVER (PARTITION BY device_id ORDER BY ts, command_id) AS pos
  FROM device_commands WHERE method IN ('start', 'stop')
),
prev AS (SELECT *, lag(method) OVER (PARTITION BY device_id ORDER BY pos) AS prev_method FROM eff),
begins AS (SELECT * FROM prev WHERE method = 'stop' AND (prev_method IS NULL OR prev_method = 'start'))
SELECT b.device_id, b.command_id AS stop_command_id, b.ts AS stopped_at,
       (SELECT min(e.ts) FROM eff e WHERE e.device_id = b.device_id AND e.method = 'start' AND e.pos =
          (SELECT min(e2.pos) FROM eff e2 WHERE e2.device_id = b.device_id AND e2.method = 'start' AND e2.pos > b.pos)) AS resumed_at
FROM begins b
