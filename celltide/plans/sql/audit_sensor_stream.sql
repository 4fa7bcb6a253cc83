-- uses: expected_keys
SELECT filename, count(*) AS expected, count(received_at) AS received,
       expected - received AS pending, if(pending = 0, 'complete', 'pending') AS status
FROM expected_keys GROUP BY filename
UNION ALL
SELECT DISTINCT filename, 0, 0, 0, 'unregistered'
FROM accepted ANTI JOIN manifest_keys USING (filename)
