-- uses: streamed_ratings
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, item_id)::INTEGER AS place,
       item_id, count(*) AS ratings
FROM (
    SELECT item_id, try_strptime(time_text, '%Y-%m-%d %H:%M:%S')::DATE AS event_day
    FROM streamed_ratings
    WHERE strftime(try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = time_text)
GROUP BY event_day, item_id QUALIFY place <= 10
