-- uses: behavior_fields
SELECT arrived_at::DATE AS arrival_day, count(*) AS events, count(*) - count(ts) AS untimed,
       count(*) FILTER (arrived_at < ts) AS early,
       count(*) FILTER (arrived_at::DATE > ts::DATE) AS late,
       max(epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS longest_delay_seconds
FROM (
    SELECT arrived_at, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS parsed,
           CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = time_text THEN parsed END AS ts
    FROM behavior_fields WHERE len(fields) = 4)
GROUP BY arrival_day
