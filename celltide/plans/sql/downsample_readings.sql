-- uses: channel_readings
SELECT tablename, channel, grain, date_trunc(grain, ts) AS period_start, count(*) AS readings,
       avg(reading) AS mean_value, sqrt(avg(reading * reading)) AS rms,
       min(reading) AS min_value, max(reading) AS max_value
FROM (SELECT *, unnest(['minute', 'hour']) AS grain FROM channel_readings)
GROUP BY ALL
