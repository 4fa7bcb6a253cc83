-- uses: liked
WITH RECURSIVE walk (step, item_id, user_count, score) AS (
    SELECT 0, item_id, count(*), 1 / count(*) OVER () FROM liked GROUP BY item_id
    UNION ALL
    SELECT step + 1, item_id, count(*),
           0.15::DOUBLE / (SELECT count(DISTINCT item_id) FROM liked) + 0.85::DOUBLE * sum(share)
    FROM (
        SELECT step, user_id, avg(score / user_count) AS share
        FROM walk JOIN liked USING (item_id) WHERE step < 20 GROUP BY step, user_id)
    JOIN liked USING (user_id)
    GROUP BY step, item_id)
SELECT item_id, user_count, score FROM walk WHERE step = 20
