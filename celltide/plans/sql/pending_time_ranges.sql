-- uses: expected_keys
SELECT filename, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS missing_seconds
FROM (
    SELECT *, epoch(ts) - row_number() OVER (PARTITION BY filename ORDER BY ts) AS run
    FROM (
        SELECT filename,
               CASE WHEN strftime(try_strptime(rowkey[3:], '%Y-%m-%d %H:%M:%S'), '%S%Y-%m-%d %H:%M:%S') = rowkey
                    THEN try_strptime(rowkey[3:], '%Y-%m-%d %H:%M:%S') END AS ts
        FROM expected_keys WHERE received_at IS NULL AND ts IS NOT NULL))
GROUP BY filename, run
