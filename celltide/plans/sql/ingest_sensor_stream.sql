-- uses: last_writes
SELECT tablename, rowkey, split_part(cell_name, ':', 1) AS family,
       split_part(cell_name, ':', 2) AS qualifier, cell_value
FROM last_writes
