-- uses: newest_cells, loaded_cells
SELECT rowkey, family, qualifier, cell_value, true AS loaded FROM loaded_cells
UNION ALL
SELECT rowkey, family, qualifier, cell_value, false
FROM newest_cells ANTI JOIN loaded_cells USING (rowkey, family, qualifier)
WHERE tablename = 'plant:assets'
