SELECT topic, partition_no, arrival_day, sum(burst)::BIGINT AS messages,
       sum(bytes)::BIGINT AS payload_bytes, max(burst) AS peak_messages,
       sum(burst) / sum(sum(burst)) OVER (PARTITION BY topic, arrival_day) AS topic_share
FROM (
    SELECT topic, partition_no, arrived_at::DATE AS arrival_day,
           time_bucket(INTERVAL 5 SECONDS, arrived_at) AS interval_start,
           count(*) AS burst, coalesce(sum(octet_length(payload)), 0) AS bytes
    FROM (SELECT * FROM sensor_messages UNION ALL SELECT * FROM behavior_messages)
    GROUP BY topic, partition_no, arrival_day, interval_start)
GROUP BY topic, partition_no, arrival_day
