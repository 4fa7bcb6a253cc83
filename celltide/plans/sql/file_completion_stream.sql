-- uses: expected_keys
SELECT filename, registered_at, max(received_at) AS last_progress_at,
       count(received_at) = count(*) AS is_complete,
       CASE WHEN is_complete THEN (epoch_us(last_progress_at) - epoch_us(registered_at)) / 1e6
       END AS seconds_to_complete
FROM expected_keys GROUP BY filename, registered_at
