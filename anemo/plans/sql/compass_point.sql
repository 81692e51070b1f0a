SELECT DISTINCT reading_id, wind_dir, CASE WHEN wind_dir BETWEEN 0 AND 15 THEN ['S','SSW','SW','WSW','W','WNW','NW','NNW','N','NNE','NE','ENE','E','ESE','SE','SSE'][wind_dir + 1] END AS wind_pos FROM raw_readings
