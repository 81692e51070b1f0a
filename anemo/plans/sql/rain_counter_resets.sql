WITH d AS (SELECT DISTINCT device_id, reading_id, idx, rain FROM raw_readings WHERE rain IS NOT NULL),
l AS (SELECT *, lag(rain) OVER (PARTITION BY device_id ORDER BY idx, reading_id) AS rain_before FROM d)
SELECT device_id, reading_id, idx, rain_before, rain AS rain_after FROM l WHERE rain < rain_before
