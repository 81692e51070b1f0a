WITH r AS (
  SELECT device_id, CAST(timezone('UTC', idx) AS DATE) AS day, reading_id, count(*) AS n,
         any_value(CASE WHEN status.lost_connection THEN 'lost_connection'
                        WHEN status IS NULL OR status.lost_connection IS NULL THEN 'no_data'
                        WHEN hum_out IS NULL OR temp_out IS NULL OR hum_in IS NULL OR temp_in IS NULL OR abs_pressure IS NULL OR wind_gust IS NULL OR wind_ave IS NULL OR wind_dir IS NULL OR rain IS NULL THEN 'null_measure' END) AS reason,
         any_value(wind_dir) AS dir
  FROM raw_readings GROUP BY ALL
)
SELECT device_id, day, count(*) AS readings, sum(n) - count(*) AS copies,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'lost_connection') AS lost_connection,
       count(*) FILTER (WHERE reason = 'no_data') AS no_data,
       count(*) FILTER (WHERE reason = 'null_measure') AS null_measure,
       count(*) FILTER (WHERE reason IS NULL AND NOT dir BETWEEN 0 AND 15) AS bad_direction
FROM r GROUP BY device_id, day
