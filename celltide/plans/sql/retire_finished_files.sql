-- uses: accepted
SELECT filename, registered_at, count(*) AS expected, count(cleared_at) AS cleared,
       CASE WHEN cleared = expected THEN 'retired'
            WHEN any_value(next_at) IS NOT NULL THEN 'replaced' ELSE 'open' END AS outcome,
       CASE WHEN cleared = expected THEN max(cleared_at) ELSE any_value(next_at) END AS closed_at,
       CASE WHEN outcome = 'open' THEN expected - cleared ELSE 0 END AS live_keys
FROM (
    SELECT *, (SELECT min(arrived_at) FROM accepted a
               WHERE a.filename = k.filename AND a.rowkey = k.rowkey AND arrived_at >= registered_at
                 AND (next_at IS NULL OR arrived_at < next_at)) AS cleared_at
    FROM (
        SELECT DISTINCT *, (SELECT min(n.registered_at) FROM manifest_keys n
                            WHERE n.filename = m.filename AND n.registered_at > m.registered_at) AS next_at
        FROM manifest_keys m
    ) k
)
GROUP BY filename, registered_at
