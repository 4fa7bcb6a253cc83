SELECT *, CASE
    WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
    WHEN line IS NULL THEN 'bad_encoding'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
    WHEN filename IS NULL OR tablename IS NULL OR (doc ->> 'data') IS NULL THEN 'missing_field'
    WHEN len(json_keys(doc -> 'data')) != 1 THEN 'row_count'
    WHEN json_type(cells) IS DISTINCT FROM 'OBJECT'
      OR len(list_filter(json_keys(cells), lambda name: len(string_split(name, ':')) != 2)) > 0
        THEN 'bad_cells'
    END AS reason
FROM (
    SELECT *, doc ->> 'filename' AS filename, doc ->> 'tablename' AS tablename,
           json_keys(doc -> 'data')[1] AS rowkey, json_extract(doc, '$.data.*')[1] AS cells
    FROM (
        -- Unquoted numbers get quotes, so that they are compared as they were written.
        SELECT *, try_cast(
            regexp_replace(line, '(":\s*)(-?[0-9][0-9.eE+-]*)(\s*[,}])', '\1"\2"\3', 'g') AS JSON) AS doc
        FROM (
            SELECT *, try(decode(payload)) AS line
            FROM sensor_messages WHERE topic IN ('sensor_main', 'sensor_aux'))))
