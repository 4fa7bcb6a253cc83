-- uses: newest_cells
SELECT tablename, rowkey, count(*)::INTEGER AS cell_count,
       list({name: family || ':' || qualifier, cell_value: cell_value}
            ORDER BY family, qualifier) AS cells
FROM newest_cells GROUP BY tablename, rowkey
