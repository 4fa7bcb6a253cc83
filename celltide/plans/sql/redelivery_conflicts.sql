-- uses: accepted_cells
SELECT tablename, rowkey, count(*) AS messages, count(DISTINCT filename) AS files,
       coalesce(max(conflicts), 0) AS conflicting_cells,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM accepted
LEFT JOIN (
    SELECT tablename, rowkey, count(*) AS conflicts
    FROM (
        SELECT tablename, rowkey, cell_name FROM accepted_cells
        GROUP BY ALL HAVING count(DISTINCT [cell_value]) > 1)
    GROUP BY ALL) USING (tablename, rowkey)
GROUP BY tablename, rowkey HAVING count(*) > 1
