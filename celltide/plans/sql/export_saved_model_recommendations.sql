-- uses: saved_lists
SELECT printf('U%07d', user_id) AS Uid,
       coalesce(string_agg(printf('D%07d', item_id), ', ' ORDER BY place), '') AS results
FROM usable_users LEFT JOIN saved_lists USING (user_id)
GROUP BY user_id
