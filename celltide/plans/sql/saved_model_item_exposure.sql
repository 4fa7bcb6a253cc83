-- uses: saved_lists, liked
SELECT item_id, count(place) AS lists, count(*) FILTER (place = 1) AS first_places,
       count(*) - count(place) AS user_count
FROM (SELECT item_id, place FROM saved_lists UNION ALL SELECT item_id, NULL FROM liked)
GROUP BY item_id
