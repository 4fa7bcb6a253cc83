-- uses: expected_keys, file_lines
SELECT filename, line_no, tablename, rowkey
FROM file_lines JOIN expected_keys USING (filename, rowkey)
WHERE rowkey_count = 1 AND received_at IS NULL
