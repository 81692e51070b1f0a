SELECT DISTINCT reading_id, wind_gust * 3.6 AS wind_gust_kph, wind_ave * 3.6 AS wind_avg_kph FROM raw_readings
