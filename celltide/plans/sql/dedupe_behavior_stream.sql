-- uses: behavior_fields
SELECT uid, behavior, aid, time_text, min(arrived_at) AS first_arrived_at, count(*) AS copies
FROM behavior_fields WHERE len(fields) = 4 GROUP BY ALL
