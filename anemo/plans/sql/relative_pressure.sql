SELECT DISTINCT reading_id, abs_pressure, abs_pressure + 9.6 AS abs_pres FROM raw_readings
