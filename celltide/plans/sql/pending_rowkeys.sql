-- uses: expected_keys
SELECT filename, rowkey, registered_at FROM expected_keys WHERE received_at IS NULL
