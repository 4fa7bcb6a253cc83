SELECT *, CASE WHEN regexp_full_match(replace(uid, 'U', ''), ' *[+-]?[0-9]+ *')
            THEN try_cast(replace(uid, 'U', '') AS INTEGER)::BIGINT END AS user_id,
       CASE WHEN regexp_full_match(replace(aid, 'D', ''), ' *[+-]?[0-9]+ *')
            THEN try_cast(replace(aid, 'D', '') AS INTEGER)::BIGINT END AS item_id,
       CASE WHEN regexp_full_match(behavior, ' *[+-]?[0-9]+ *')
            THEN try_cast(behavior AS INTEGER) END AS rating
FROM (
    SELECT *, fields[1] AS uid, fields[2] AS behavior, fields[3] AS aid, fields[4] AS time_text
    FROM (
        SELECT *, string_split(try(decode(payload)), chr(1)) AS fields
        FROM behavior_messages WHERE topic = 'behavior'))
