-- uses: manifest, accepted
SELECT filename, rowkey, count(*) AS messages, max(arrived_at) AS last_arrived_at, CASE
    WHEN filename NOT IN (SELECT filename FROM manifest_keys) THEN 'unregistered'
    WHEN registered_at IS NULL THEN 'unexpected_key'
    WHEN max(arrived_at) < registered_at THEN 'too_early'
    END AS reason
FROM accepted LEFT JOIN manifest USING (filename, rowkey)
GROUP BY filename, rowkey, registered_at
HAVING registered_at IS NULL OR max(arrived_at) < registered_at
