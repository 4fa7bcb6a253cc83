-- uses: newest_cells, loaded_cells
SELECT family, qualifier,
       count(*) FILTER (s.tablename IS NULL) AS inserted,
       count(*) FILTER (s.cell_value = l.cell_value) AS unchanged,
       count(*) - inserted - unchanged AS changed,
       sum(lines - 1)::BIGINT AS superseded
FROM loaded_cells l
LEFT JOIN (SELECT * FROM newest_cells WHERE tablename = 'plant:assets') s
    USING (rowkey, family, qualifier)
GROUP BY family, qualifier
