-- uses: last_writes
SELECT tablename, cell_name, date_trunc('minute', ts) AS minute_start, count(*) AS readings,
       avg(number) AS mean_value, min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT *, CASE WHEN regexp_full_match(cell_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(cell_value AS DOUBLE))
                   THEN try_cast(cell_value AS DOUBLE) END AS number
    FROM last_writes)
WHERE ts IS NOT NULL AND number IS NOT NULL
GROUP BY ALL
