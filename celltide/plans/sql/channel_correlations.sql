-- uses: channel_readings
WITH centred AS (
    SELECT * REPLACE (reading - min(reading) OVER (PARTITION BY tablename, channel) AS reading)
    FROM channel_readings)
SELECT tablename, channel_a::INTEGER AS channel_a, channel_b::INTEGER AS channel_b,
       coalesce(paired, 0) AS seconds_paired, correlation
FROM (
    SELECT * FROM (SELECT DISTINCT tablename FROM channel_readings),
                  range(1, 17) AS a (channel_a), range(1, 17) AS b (channel_b)
    WHERE channel_a < channel_b)
LEFT JOIN (
    SELECT tablename, a.channel AS channel_a, b.channel AS channel_b, count(*) AS paired,
           CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
                THEN corr(a.reading, b.reading) END AS correlation
    FROM centred a JOIN centred b USING (tablename, ts)
    WHERE a.channel < b.channel
    GROUP BY tablename, a.channel, b.channel) USING (tablename, channel_a, channel_b)
