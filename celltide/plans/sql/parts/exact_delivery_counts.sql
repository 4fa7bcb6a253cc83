-- uses: accepted, manifest
SELECT filename, count(*) AS messages,
       (SELECT nullif(count(*), 0) FROM manifest m WHERE m.filename = a.filename) AS expected,
       count(DISTINCT rowkey) AS delivered
FROM accepted a GROUP BY filename
