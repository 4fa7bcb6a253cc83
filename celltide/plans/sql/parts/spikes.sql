-- uses: channel_readings
SELECT tablename, channel, ts, reading, (count(*) OVER baseline)::INTEGER AS baseline_count,
       avg(reading) OVER baseline AS baseline_mean,
       (reading - baseline_mean) / stddev_samp(reading) OVER baseline AS z_score
FROM channel_readings
WINDOW baseline AS (
    PARTITION BY tablename, channel ORDER BY ts
    RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING)
QUALIFY baseline_count >= 10 AND min(reading) OVER baseline < max(reading) OVER baseline
    AND abs(z_score) > 6
