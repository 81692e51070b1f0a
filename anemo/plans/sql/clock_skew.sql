WITH d AS (SELECT DISTINCT reading_id, device_id, idx, rec_time FROM raw_readings),
s AS (SELECT d.device_id, (epoch_us(d.rec_time) - (epoch_us(d.idx) + CAST(st.utc_offset_minutes AS BIGINT) * 60000000)) / 1000000.0 AS skew
      FROM d JOIN stations st ON d.device_id = st.device_id)
SELECT device_id, count(*) AS readings, median(skew) AS skew_median_s, min(skew) AS skew_min_s, max(skew) AS skew_max_s
FROM s GROUP BY device_id
