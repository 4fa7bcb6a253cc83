-- uses: streamed_ratings
SELECT item_id, count(*) AS ratings FROM streamed_ratings GROUP BY item_id
