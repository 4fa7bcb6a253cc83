-- uses: scores, streamed_ratings
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS place,
       item_id, score
FROM scores
SEMI JOIN streamed_ratings USING (user_id)
ANTI JOIN (SELECT user_id, item_id FROM streamed_ratings) USING (user_id, item_id)
QUALIFY place <= 3
