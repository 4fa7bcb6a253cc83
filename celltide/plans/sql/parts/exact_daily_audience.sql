WITH days AS (SELECT *, rated_at::DATE AS day FROM rating_history WHERE rated_at IS NOT NULL)
SELECT day, count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       (SELECT count(DISTINCT user_id) FROM days w WHERE w.day BETWEEN d.day - 6 AND d.day)
           AS week_users
FROM days d GROUP BY day
