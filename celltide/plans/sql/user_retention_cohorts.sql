WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', rated_at)::DATE AS week_start
    FROM rating_history WHERE rated_at IS NOT NULL
), users AS (
    SELECT user_id, min(week_start) AS cohort_week FROM visits GROUP BY user_id
)
SELECT cohort_week, weeks.week_start, count(*) AS cohort_users, count(now.user_id) AS active_users,
       count(now.user_id) FILTER (before.user_id IS NULL AND weeks.week_start > cohort_week)
           AS returned_users,
       active_users / cohort_users AS retention
FROM users
JOIN (SELECT DISTINCT week_start FROM visits) weeks ON weeks.week_start >= cohort_week
LEFT JOIN visits now ON now.user_id = users.user_id AND now.week_start = weeks.week_start
LEFT JOIN visits before ON before.user_id = users.user_id AND before.week_start = weeks.week_start - 7
GROUP BY cohort_week, weeks.week_start
