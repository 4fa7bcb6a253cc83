-- uses: behavior_fields
SELECT partition_no, msg_offset, CASE
    WHEN payload IS NULL THEN 'no_payload'
    WHEN fields IS NULL THEN 'bad_encoding'
    WHEN len(fields) != 4 THEN 'field_count'
    WHEN user_id IS NULL THEN 'bad_user'
    WHEN item_id IS NULL THEN 'bad_item'
    WHEN rating IS NULL THEN 'bad_behavior'
    END AS reason,
    coalesce(len(fields) = 4, false) AS is_stored
FROM behavior_fields WHERE reason IS NOT NULL
