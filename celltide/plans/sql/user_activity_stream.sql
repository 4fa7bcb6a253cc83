-- uses: streamed_ratings
SELECT user_id, count(*) AS ratings,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM streamed_ratings GROUP BY user_id
