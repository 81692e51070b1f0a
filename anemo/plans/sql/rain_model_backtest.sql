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
rises AS (
  SELECT device_id, rec_time, rain_total,
         CASE WHEN rain_total > lag(rain_total) OVER w THEN rain_total - lag(rain_total) OVER w ELSE 0 END AS rise
  FROM gauge WINDOW w AS (PARTITION BY device_id ORDER BY rec_time, rain_total)
),
features AS (
  SELECT device_id, date_trunc('hour', rec_time) AS h, avg(temp_out) AS temp_out, avg(hum_out) AS hum_out, avg(abs_pres) AS abs_pres
  FROM records
  WHERE rec_time IS NOT NULL AND temp_out IS NOT NULL AND hum_out IS NOT NULL AND abs_pres IS NOT NULL
  GROUP BY ALL
),
outcomes AS (
  SELECT device_id, date_trunc('hour', rec_time) - INTERVAL 1 HOUR AS h, CASE WHEN sum(rise) > 0 THEN 1.0 ELSE 0.0 END AS rain
  FROM rises GROUP BY ALL
),
scored AS (
  SELECT model_version, rain,
         1.0 / (1.0 + exp(-(intercept + coef_temp_out * (temp_out - center_temp_out)
                             + coef_hum_out * (hum_out - center_hum_out)
                             + coef_abs_pres * (abs_pres - center_abs_pres)))) AS p
  FROM features JOIN outcomes USING (device_id, h) CROSS JOIN rain_model
)
SELECT m.model_version, count(p) AS examples, CAST(coalesce(sum(rain), 0) AS BIGINT) AS rainy,
       avg(100 * p) AS probability_avg, avg((p - rain) * (p - rain)) AS brier_score
FROM rain_model m LEFT JOIN scored s ON s.model_version = m.model_version GROUP BY m.model_version
