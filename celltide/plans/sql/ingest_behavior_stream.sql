-- uses: behavior_fields
SELECT partition_no, msg_offset,
       (row_number() OVER (ORDER BY partition_no, msg_offset) - 1)::VARCHAR AS rowkey,
       uid, behavior, aid, time_text
FROM behavior_fields WHERE len(fields) = 4
