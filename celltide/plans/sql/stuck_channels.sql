-- uses: channel_readings
SELECT tablename, channel, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS run_seconds, reading
FROM (
    SELECT *, epoch(ts) - row_number() OVER (PARTITION BY tablename, channel, reading ORDER BY ts) AS run
    FROM channel_readings)
GROUP BY tablename, channel, reading, run HAVING count(*) >= 10
