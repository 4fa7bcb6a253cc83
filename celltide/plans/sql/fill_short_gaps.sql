-- uses: channel_readings
SELECT tablename, channel, ts + to_seconds(step) AS ts,
       reading + (next_reading - reading) * step / (gap + 1) AS filled_value,
       gap::INTEGER AS gap_seconds
FROM (
    SELECT *, unnest(range(1, gap + 1)) AS step
    FROM (
        SELECT *, date_diff('second', ts, lead(ts) OVER series) - 1 AS gap,
               lead(reading) OVER series AS next_reading
        FROM channel_readings
        WINDOW series AS (PARTITION BY tablename, channel ORDER BY ts)
        QUALIFY gap BETWEEN 1 AND 10))
