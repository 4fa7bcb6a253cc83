-- uses: saved_lists
SELECT date_trunc('week', rated_at)::DATE AS week_start,
       count(DISTINCT r.user_id) AS active_users,
       count(DISTINCT u.user_id) AS covered_users,
       count(DISTINCT l.user_id) AS hit_users,
       hit_users / nullif(covered_users, 0) AS hit_rate
FROM rating_history r
LEFT JOIN usable_users u ON u.user_id = r.user_id
LEFT JOIN saved_lists l ON l.user_id = r.user_id AND l.item_id = r.item_id
WHERE rating > 0 AND rated_at IS NOT NULL
GROUP BY week_start
