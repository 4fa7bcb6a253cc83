-- uses: manifest, file_lines
SELECT DISTINCT filename, rowkey, true AS renewed FROM file_lines WHERE rowkey IS NOT NULL
UNION ALL
SELECT filename, rowkey, false FROM manifest ANTI JOIN sensor_files USING (filename)
