-- uses: manifest, accepted
SELECT m.filename, m.rowkey, m.registered_at, min(a.arrived_at) AS received_at
FROM manifest m
LEFT JOIN accepted a
  ON a.filename = m.filename AND a.rowkey = m.rowkey AND a.arrived_at >= m.registered_at
GROUP BY ALL
