-- uses: active_users
SELECT * FROM active_users
