SELECT rowkey, cell_no::INTEGER AS cell_no, cell ->> 'columnFamily' AS family,
       cell ->> 'qualifier' AS qualifier, cell ->> 'value' AS cell_value
FROM (
    SELECT rowkey, generate_subscripts(pieces, 1) AS cell_no, try_cast(unnest(pieces) AS JSON) AS cell
    FROM (SELECT rowkey, string_split(cells_text, chr(10)) AS pieces FROM behavior_scan))
QUALIFY bool_and(coalesce(json_type(cell) = 'OBJECT', false)) OVER (PARTITION BY rowkey)
