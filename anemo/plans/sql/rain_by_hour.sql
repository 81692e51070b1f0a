WITH records AS (
  SELECT path AS source_file, line_no,
    json_extract_string(line, '$.IoTHub.ConnectionDeviceId') AS device_id,
    CASE WHEN json_exists(line, '$.IoTHub.MessageID') THEN json_extract_string(line, '$.IoTHub.MessageID')
         ELSE json_extract_string(line, '$.IoTHub.MessageId') END AS message_id,
    TRY_CAST(json_extract_string(line, '$.rec_time') AS TIMESTAMP) AS rec_time,
    TRY_CAST(regexp_replace(json_extract_string(line, '$.EventEnqueuedUtcTime'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS enqueued_at,
    CASE WHEN json_type(line, '$.hum_out') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(line, '$.hum_out') AS BIGINT) END AS hum_out,
    CASE WHEN json_type(line, '$.temp_out') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.temp_out') AS DOUBLE) END AS temp_out,
    CASE WHEN json_type(line, '$.hum_in') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(line, '$.hum_in') AS BIGINT) END AS hum_in,
    CASE WHEN json_type(line, '$.temp_in') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.temp_in') AS DOUBLE) END AS temp_in,
    CASE WHEN json_type(line, '$.abs_pres') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.abs_pres') AS DOUBLE) END AS abs_pres,
    CASE WHEN json_type(line, '$.wind_gust') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.wind_gust') AS DOUBLE) END AS wind_gust,
    CASE WHEN json_type(line, '$.wind_avg') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.wind_avg') AS DOUBLE) END AS wind_avg,
    CASE WHEN json_type(line, '$.wind_dir') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(line, '$.wind_dir') AS BIGINT) END AS wind_dir,
    json_extract_string(line, '$.wind_pos') AS wind_pos,
    CASE WHEN json_type(line, '$.rain_total') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(line, '$.rain_total') AS DOUBLE) END AS rain_total
  FROM archive_lines
  WHERE (json_valid(line) AND json_type(line) = 'OBJECT' AND list_contains(json_keys(line), 'rec_time'))
),
gauge AS (
  SELECT DISTINCT device_id, rec_time, rain_total FROM records
  WHERE rain_total IS NOT NULL AND abs(epoch_us(rec_time) - epoch_us(enqueued_at)) <= 86400000000
),
steps AS (
  SELECT device_id, rec_time AS b, lag(rec_time) OVER w AS a, rain_total - lag(rain_total) OVER w AS rise
  FROM gauge WINDOW w AS (PARTITION BY device_id ORDER BY rec_time, rain_total)
),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour_start
  FROM steps WHERE rise > 0
),
shares AS (
  SELECT device_id, hour_start,
         CASE WHEN a = b THEN rise
              ELSE rise * (epoch_us(least(b, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour_start))) / (epoch_us(b) - epoch_us(a)) END AS mm
  FROM hours
)
SELECT device_id, hour_start, sum(mm) AS rain_mm FROM shares WHERE mm > 0 GROUP BY ALL
