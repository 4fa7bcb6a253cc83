WITH levels AS (
    SELECT tablename, name[3:]::INT AS channel, ts::DATE AS day, median(reading) AS level,
           day < DATE '2025-08-25' AS is_known
    FROM (
        UNPIVOT (FROM sensor_readings UNION ALL FROM wear_readings)
        ON COLUMNS('^ch') INTO NAME name VALUE reading)
    WHERE ts IS NOT NULL AND isfinite(reading) GROUP BY tablename, name, day
), alarms AS (
    SELECT tablename, channel, min(alarm_level) AS alarm_level
    FROM alarm_levels WHERE isfinite(alarm_level) GROUP BY ALL
), days AS (
    SELECT *, count_if(level >= alarm_level) OVER (
        PARTITION BY tablename, channel ORDER BY day ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) = 3 AS starts_alarm
    FROM levels LEFT JOIN alarms USING (tablename, channel)
)
SELECT tablename, channel, alarm_level, count(*) FILTER (is_known) AS days_seen,
       CASE WHEN least(days_seen, count(*) - days_seen) >= 28 THEN
           list_median(max_by(level, day, 7)) - list_median(max_by(level, day, 7) FILTER (is_known)) > 0.05
       END AS rose,
       min(day) FILTER (starts_alarm AND NOT is_known) AS alarm_day
FROM days GROUP BY tablename, channel, alarm_level HAVING days_seen > 0
