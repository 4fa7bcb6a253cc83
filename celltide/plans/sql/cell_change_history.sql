-- uses: distinct_writes
SELECT tablename, rowkey, family, qualifier, written_at AS valid_from,
       lead(written_at) OVER (
           PARTITION BY tablename, rowkey, family, qualifier ORDER BY written_at) AS valid_to,
       cell_value
FROM (
    SELECT * FROM distinct_writes
    WINDOW cell AS (PARTITION BY tablename, rowkey, family, qualifier ORDER BY written_at)
    QUALIFY row_number() OVER cell = 1 OR cell_value IS DISTINCT FROM lag(cell_value) OVER cell)
