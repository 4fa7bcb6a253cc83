-- uses: liked
WITH links AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS audience FROM liked)
SELECT a.item_id,
       row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INTEGER AS place,
       b.item_id AS other_item_id, count(*) AS shared_users,
       count(*) / sqrt(a.audience * b.audience) AS cosine
FROM links a JOIN links b ON a.user_id = b.user_id AND a.item_id != b.item_id
GROUP BY a.item_id, b.item_id, a.audience, b.audience
QUALIFY place <= 10
