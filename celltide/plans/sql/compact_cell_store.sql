-- uses: distinct_writes
SELECT * FROM distinct_writes
QUALIFY written_at > TIMESTAMP '2025-02-17'
     OR written_at = max(written_at) FILTER (written_at <= TIMESTAMP '2025-02-17')
                     OVER (PARTITION BY tablename, rowkey, family, qualifier)
