-- uses: accepted_cells
SELECT tablename, messages, coalesce(written, 0) AS cells_written, coalesce(kept, 0) AS cells_stored
FROM (SELECT tablename, count(*) AS messages FROM accepted GROUP BY tablename)
LEFT JOIN (
    SELECT tablename, count(*) AS written, count(DISTINCT (rowkey, cell_name)) AS kept
    FROM accepted_cells GROUP BY tablename) USING (tablename)
