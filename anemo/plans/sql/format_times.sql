SELECT DISTINCT reading_id, strftime(rec_time, '%Y-%m-%dT%H:%M:%S.%f') AS rec_time_text, strftime(timezone('UTC', idx), '%Y-%m-%d %H:%M:%S') AS idx_text FROM raw_readings
