SELECT DISTINCT reading_id, CAST(round(CAST(temp_out AS DECIMAL(38,10)), 1) AS DOUBLE) AS temp_out, CAST(round(CAST(temp_in AS DECIMAL(38,10)), 1) AS DOUBLE) AS temp_in, CAST(round(CAST(abs_pressure AS DECIMAL(38,10)), 1) AS DOUBLE) AS abs_pressure, CAST(round(CAST(wind_gust AS DECIMAL(38,10)), 1) AS DOUBLE) AS wind_gust, CAST(round(CAST(wind_ave AS DECIMAL(38,10)), 1) AS DOUBLE) AS wind_ave, CAST(round(CAST(rain AS DECIMAL(38,10)), 1) AS DOUBLE) AS rain FROM raw_readings
