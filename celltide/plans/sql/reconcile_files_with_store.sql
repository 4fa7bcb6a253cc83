-- uses: file_lines, newest_cells
WITH last_lines AS (
    SELECT filename, tablename, rowkey, arg_max(cells, line_no) AS cells
    FROM file_lines WHERE is_accepted GROUP BY ALL),
line_cells AS (
    SELECT filename, tablename, rowkey, unnest(json_keys(cells)) AS cell_name,
           unnest(json_extract_string(cells, '$.*')) AS cell_value
    FROM last_lines),
differing AS (
    SELECT filename, tablename, rowkey, count(*) AS differences
    FROM line_cells l
    WHERE NOT EXISTS (
        SELECT 1 FROM newest_cells s
        WHERE s.tablename = l.tablename AND s.rowkey = l.rowkey
          AND s.family || ':' || s.qualifier = l.cell_name
          AND s.cell_value IS NOT DISTINCT FROM l.cell_value)
    GROUP BY ALL)
SELECT filename, tablename, rowkey, coalesce(differences, 0)::INTEGER AS differing_cells,
       CASE WHEN is_stored IS NULL THEN 'missing'
            WHEN differences IS NULL THEN 'equal' ELSE 'different' END AS state
FROM last_lines
LEFT JOIN differing USING (filename, tablename, rowkey)
LEFT JOIN (SELECT DISTINCT tablename, rowkey, true AS is_stored FROM cell_versions)
    USING (tablename, rowkey)
