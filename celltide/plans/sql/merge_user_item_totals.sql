-- uses: streamed_ratings
SELECT user_id, item_id, count(*) AS ratings, sum(rating)::BIGINT AS rating_sum,
       max(rating) AS best_rating, count(*) FILTER (is_new) AS new_ratings
FROM (
    SELECT user_id, item_id, rating, false AS is_new FROM rating_history
    UNION ALL
    SELECT user_id, item_id, rating, true FROM streamed_ratings)
GROUP BY ALL
