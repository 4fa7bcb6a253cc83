SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, count(*) FILTER (skipped > 0) AS gaps,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, coalesce(max(skipped), 0) AS longest_gap
FROM (
    SELECT topic, partition_no, msg_offset,
           msg_offset - 1 - lag(msg_offset) OVER (
               PARTITION BY topic, partition_no ORDER BY msg_offset) AS skipped
    FROM (SELECT * FROM sensor_messages UNION ALL SELECT * FROM behavior_messages))
GROUP BY topic, partition_no
