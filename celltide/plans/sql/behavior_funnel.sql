WITH RECURSIVE reached(user_id, item_id, step, reached_at, seconds) AS (
    SELECT user_id, item_id, 1, min(rated_at), NULL::DOUBLE
    FROM rating_history WHERE rating = 1 AND rated_at IS NOT NULL GROUP BY user_id, item_id
    UNION ALL
    SELECT user_id, item_id, step + 1, min(rated_at), min(epoch_us(rated_at) - epoch_us(reached_at)) / 1e6
    FROM reached JOIN rating_history USING (user_id, item_id)
    WHERE rating = step + 1 AND step < 5 AND rated_at >= reached_at GROUP BY user_id, item_id, step
), steps AS (
    SELECT DISTINCT item_id, unnest([1, 2, 3, 4, 5]) AS step FROM reached
)
SELECT item_id, step, count(user_id) AS users,
       users / nullif(lag(users) OVER (PARTITION BY item_id ORDER BY step), 0) AS conversion,
       median(seconds) AS median_seconds
FROM steps LEFT JOIN reached USING (item_id, step) GROUP BY item_id, step
