-- uses: active_users
SELECT * FROM rating_history WHERE user_id IN (SELECT user_id FROM active_users)
