SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings,
       count(DISTINCT item_id) AS item_count, max(rating) AS best_rating
FROM (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM (
        SELECT *, coalesce(rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                           > INTERVAL 1800 SECONDS, true) AS is_start
        FROM rating_history WHERE rated_at IS NOT NULL))
GROUP BY user_id, visit
