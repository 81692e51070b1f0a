WITH readings AS (
  SELECT json_extract_string(line, '$.IoTHub.ConnectionDeviceId') AS device_id,
    date_trunc('hour', TRY_CAST(regexp_replace(json_extract_string(line, '$.EventEnqueuedUtcTime'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) AS hour_start,
    CASE WHEN json_type(line, '$.temp_out') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.temp_out') AS DOUBLE) END AS temp_out
  FROM archive_lines
  WHERE (json_valid(line) AND json_type(line) = 'OBJECT' AND list_contains(json_keys(line), 'rec_time'))
),
hourly AS (
  SELECT device_id, hour_start, avg(temp_out) AS temp_avg
  FROM readings WHERE temp_out IS NOT NULL AND hour_start IS NOT NULL
  GROUP BY device_id, hour_start
),
placed AS (
  SELECT DISTINCT device_id, radians(latitude) AS lat, radians(longitude) AS lon
  FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
near AS (
  SELECT a.device_id, b.device_id AS neighbour
  FROM placed a JOIN placed b ON a.device_id <> b.device_id
  QUALIFY row_number() OVER (PARTITION BY a.device_id ORDER BY
    round(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2), 15), b.device_id) <= 5
),
around AS (
  SELECT near.device_id, hour_start, count(*) AS neighbours, median(temp_avg) AS neighbour_temp
  FROM near JOIN hourly ON hourly.device_id = near.neighbour GROUP BY ALL
)
SELECT hourly.device_id, hour_start, temp_avg, coalesce(neighbours, 0) AS neighbours, neighbour_temp
FROM hourly SEMI JOIN placed USING (device_id) LEFT JOIN around USING (device_id, hour_start)
