SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS place,
       user_id, count(*) AS ratings
FROM rating_history GROUP BY user_id QUALIFY place <= 1000
