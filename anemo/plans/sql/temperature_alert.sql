SELECT DISTINCT reading_id, temp_out, temp_out > 40.0 AS alert, CASE WHEN temp_out > 40.0 THEN 'true' WHEN temp_out <= 40.0 THEN 'false' END AS alert_text FROM raw_readings
