SELECT tablename, channel, list_sort(list(reading)) AS readings
FROM (
    SELECT tablename, unnest(range(1, 17)) AS channel,
           unnest([
            ch01, ch02, ch03, ch04, ch05, ch06, ch07, ch08,
            ch09, ch10, ch11, ch12, ch13, ch14, ch15, ch16]) AS reading
    FROM sensor_readings)
WHERE isfinite(reading)
GROUP BY ALL
