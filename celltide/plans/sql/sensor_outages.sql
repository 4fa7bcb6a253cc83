-- uses: channel_readings
SELECT tablename, ts AS last_seen, lead(ts) OVER (PARTITION BY tablename ORDER BY ts) AS next_seen,
       date_diff('second', last_seen, next_seen) - 1 AS missing_seconds
FROM (SELECT DISTINCT tablename, ts FROM channel_readings)
QUALIFY missing_seconds > 0
