SELECT rowkey, written_at,
       max(cell_value) FILTER (qualifier = 'Uid') AS uid,
       max(cell_value) FILTER (qualifier = 'behavior') AS behavior,
       max(cell_value) FILTER (qualifier = 'Aid') AS aid,
       max(cell_value) FILTER (qualifier = 'Time') AS time_text,
       written_at < max(written_at) OVER (PARTITION BY rowkey) AS overwritten
FROM cell_versions
WHERE tablename = 'site:behavior' AND family = 'INFO'
  AND qualifier IN ('Uid', 'behavior', 'Aid', 'Time')
GROUP BY rowkey, written_at
