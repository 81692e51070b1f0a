WITH v AS (SELECT DISTINCT reading_id, device_id, abs_pressure FROM raw_readings WHERE status IS NOT NULL AND status.lost_connection = false AND hum_out IS NOT NULL AND temp_out IS NOT NULL AND hum_in IS NOT NULL AND temp_in IS NOT NULL AND abs_pressure IS NOT NULL AND wind_gust IS NOT NULL AND wind_ave IS NOT NULL AND wind_dir IS NOT NULL AND rain IS NOT NULL)
SELECT v.reading_id, v.device_id, coalesce(st.pressure_offset_hpa, 9.6) AS offset_used,
       CAST(round(CAST(v.abs_pressure + coalesce(st.pressure_offset_hpa, 9.6) AS DECIMAL(38,10)), 1) AS DOUBLE) AS abs_pres
FROM v LEFT JOIN stations st ON v.device_id = st.device_id
