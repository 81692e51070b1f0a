SELECT * FROM (
  SELECT *, CASE WHEN status.lost_connection THEN 'lost_connection'
                 WHEN status IS NULL OR status.lost_connection IS NULL THEN 'no_data'
                 WHEN hum_out IS NULL OR temp_out IS NULL OR hum_in IS NULL OR temp_in IS NULL OR abs_pressure IS NULL OR wind_gust IS NULL OR wind_ave IS NULL OR wind_dir IS NULL OR rain IS NULL THEN 'null_measure' END AS reason
  FROM raw_readings) WHERE reason IS NOT NULL
