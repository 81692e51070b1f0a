WITH s AS (SELECT DISTINCT * FROM hourly_serving),
p AS (SELECT *, date_trunc('day', rec_datetime - INTERVAL 1 HOUR) AS period_start FROM s)
SELECT deviceID, period_start, CAST(sum(rainfall_hour) AS DECIMAL(20,1)) AS rainfall, min(temp_min) AS temp_min,
       max(temp_max) AS temp_max, max(wind_gust_max) AS wind_gust_max,
       CASE WHEN count(wind_avg) > 0 THEN CAST(CAST(sign(sum(CAST(wind_avg * 10 AS BIGINT))) * ((2 * abs(sum(CAST(wind_avg * 10 AS BIGINT))) + count(wind_avg)) // (2 * count(wind_avg))) AS DECIMAL(18,0)) / 10 AS DECIMAL(10,1)) END AS wind_avg,
       min(humidity_min) AS humidity_min, max(humidity_max) AS humidity_max,
       min(air_pressure_min) AS air_pressure_min, max(air_pressure_max) AS air_pressure_max, count(*) AS hours
FROM p GROUP BY deviceID, period_start
