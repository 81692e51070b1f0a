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
msgs AS (
  SELECT source_file, line_no, device_id, message_id, CASE WHEN regexp_full_match(string_split(message_id, '_')[2], '[0-9]+') THEN TRY_CAST(string_split(message_id, '_')[2] AS BIGINT) END AS seq, rec_time, enqueued_at,
    hum_out, temp_out, hum_in, temp_in, abs_pres, wind_gust, wind_avg, wind_dir, wind_pos, rain_total,
    CAST(NULL AS BOOLEAN) AS temperature_alert,
    regexp_extract(source_file, '(?:year=)?([0-9]{4})/(?:month=)?([0-9]{2})/(?:day=)?([0-9]{2})/(?:hour=)?([0-9]{2})/[^/]*$', ['y','m','d','h']) AS _f
  FROM records
),
arch AS (
  SELECT * EXCLUDE (_f), _f.y || '/' || _f.m || '/' || _f.d || '/' || _f.h AS folder FROM msgs
),
h AS (SELECT device_id AS deviceID, (date_trunc('hour', max(rec_time)) + INTERVAL 1 HOUR) AS rec_datetime, to_timestamp((floor(epoch(enqueued_at) / 3600) + 1) * 3600) AS enq_utctime,
    CAST(round(CAST(max(rain_total) - min(rain_total) AS DECIMAL(38,10)), 1) AS DECIMAL(10,1)) AS rainfall_hour,
    min(temp_out) AS temp_min, max(temp_out) AS temp_max, max(wind_gust) AS wind_gust_max,
    CASE WHEN count(wind_avg) > 0 THEN CAST(CAST(sign(sum(CAST(round(wind_avg * 10) AS BIGINT))) * ((2 * abs(sum(CAST(round(wind_avg * 10) AS BIGINT))) + count(wind_avg)) // (2 * count(wind_avg))) AS DECIMAL(18,0)) / 10 AS DECIMAL(10,1)) END AS wind_avg,
    min(hum_out) AS humidity_min, max(hum_out) AS humidity_max,
    min(abs_pres) AS air_pressure_min, max(abs_pres) AS air_pressure_max
  FROM arch
  GROUP BY device_id, to_timestamp((floor(epoch(enqueued_at) / 3600) + 1) * 3600)),
pairs AS (SELECT deviceID, enq_utctime FROM h UNION SELECT deviceID, enq_utctime FROM hourly_serving),
counted AS (
  SELECT p.deviceID, p.enq_utctime,
    (SELECT count(*) FROM h WHERE h.deviceID IS NOT DISTINCT FROM p.deviceID AND h.enq_utctime IS NOT DISTINCT FROM p.enq_utctime) AS backed,
    (SELECT count(*) FROM hourly_serving s WHERE s.deviceID IS NOT DISTINCT FROM p.deviceID AND s.enq_utctime IS NOT DISTINCT FROM p.enq_utctime) AS stored,
    (SELECT count(*) FROM hourly_serving s JOIN h ON s.deviceID IS NOT DISTINCT FROM h.deviceID AND s.rec_datetime IS NOT DISTINCT FROM h.rec_datetime AND s.enq_utctime IS NOT DISTINCT FROM h.enq_utctime AND s.rainfall_hour IS NOT DISTINCT FROM h.rainfall_hour AND s.temp_min IS NOT DISTINCT FROM h.temp_min AND s.temp_max IS NOT DISTINCT FROM h.temp_max AND s.wind_gust_max IS NOT DISTINCT FROM h.wind_gust_max AND s.wind_avg IS NOT DISTINCT FROM h.wind_avg AND s.humidity_min IS NOT DISTINCT FROM h.humidity_min AND s.humidity_max IS NOT DISTINCT FROM h.humidity_max AND s.air_pressure_min IS NOT DISTINCT FROM h.air_pressure_min AND s.air_pressure_max IS NOT DISTINCT FROM h.air_pressure_max
     WHERE s.deviceID IS NOT DISTINCT FROM p.deviceID AND s.enq_utctime IS NOT DISTINCT FROM p.enq_utctime) AS matching
  FROM pairs p
),
judged AS (
  SELECT *, CASE WHEN backed = 0 THEN 'unbacked' WHEN stored = 0 THEN 'missing' WHEN matching = 0 THEN 'wrong'
                 WHEN matching < stored THEN 'mixed' WHEN stored > 1 THEN 'repeated' END AS finding
  FROM counted
)
SELECT deviceID, enq_utctime, finding, stored, matching FROM judged WHERE finding IS NOT NULL
