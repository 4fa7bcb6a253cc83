-- uses: accepted
SELECT time_bucket(INTERVAL 5 SECONDS, arrived_at) AS interval_start, filename,
       count(DISTINCT rowkey) AS rowkey_count,
       string_agg(DISTINCT rowkey, ';' ORDER BY rowkey) AS rowkeys
FROM accepted GROUP BY ALL
