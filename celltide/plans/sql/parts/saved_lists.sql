-- uses: scores
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
FROM scores QUALIFY place <= 3
