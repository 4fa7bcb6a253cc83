SELECT tablename, rowkey, family, qualifier, written_at, max(cell_value) AS cell_value
FROM cell_versions GROUP BY ALL
