-- uses: newest_cells
SELECT tablename, rowkey, family, qualifier,
       CASE WHEN strftime(try_strptime(rowkey[3:], '%Y-%m-%d %H:%M:%S'), '%S%Y-%m-%d %H:%M:%S') = rowkey
            THEN try_strptime(rowkey[3:], '%Y-%m-%d %H:%M:%S') END AS ts,
       cell_value
FROM newest_cells
WHERE starts_with(tablename, 'plant:rig')
  AND ts >= TIMESTAMP '2025-01-06 00:00:00' AND ts < TIMESTAMP '2025-01-27 12:00:00'
