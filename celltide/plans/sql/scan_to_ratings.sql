-- uses: scanned_cells
SELECT rowkey,
       CASE WHEN regexp_full_match(replace(uid, 'U', ''), ' *[+-]?[0-9]+ *')
            THEN try_cast(replace(uid, 'U', '') AS INTEGER)::BIGINT END AS user_id,
       CASE WHEN regexp_full_match(replace(aid, 'D', ''), ' *[+-]?[0-9]+ *')
            THEN try_cast(replace(aid, 'D', '') AS INTEGER)::BIGINT END AS item_id,
       CASE WHEN regexp_full_match(behavior, ' *[+-]?[0-9]+ *')
            THEN try_cast(behavior AS INTEGER) END AS rating
FROM (
    SELECT rowkey,
           arg_max_null(cell_value, cell_no) FILTER (qualifier = 'Uid') AS uid,
           arg_max_null(cell_value, cell_no) FILTER (qualifier = 'Aid') AS aid,
           arg_max_null(cell_value, cell_no) FILTER (qualifier = 'behavior') AS behavior
    FROM scanned_cells GROUP BY rowkey)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
