-- uses: behavior_fields
SELECT * FROM behavior_fields
WHERE len(fields) = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
