-- uses: liked
WITH cold AS (SELECT DISTINCT user_id FROM rating_history ANTI JOIN user_factors USING (user_id)),
popularity AS (SELECT item_id, count(*) AS users FROM liked GROUP BY item_id),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY users DESC, item_id) AS place
    FROM (SELECT * FROM cold, popularity) ANTI JOIN rating_history USING (user_id, item_id)
    QUALIFY place <= 3)
SELECT printf('U%07d', user_id) AS Uid,
       coalesce(string_agg(printf('D%07d', item_id), ', ' ORDER BY place), '') AS results
FROM cold LEFT JOIN lists USING (user_id)
GROUP BY user_id
