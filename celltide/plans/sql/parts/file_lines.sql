SELECT *, json_keys(doc -> 'data')[1] AS rowkey, len(json_keys(doc -> 'data')) AS rowkey_count,
       coalesce(len(json_keys(doc -> 'data')) = 1 AND json_type(cells) = 'OBJECT' AND len(
           list_filter(json_keys(cells), lambda name: len(string_split(name, ':')) != 2)) = 0,
           false) AS is_accepted
FROM (
    SELECT *, json_extract(doc, '$.data.*')[1] AS cells
    FROM (
        SELECT *, try_cast(
            regexp_replace(stripped, '(":\s*)(-?[0-9][0-9.eE+-]*)(\s*[,}])', '\1"\2"\3', 'g') AS JSON) AS doc
        FROM (
            SELECT *, regexp_replace(line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
            FROM sensor_files)))
