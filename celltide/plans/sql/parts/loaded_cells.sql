SELECT fields[1] AS rowkey, fields[2] AS family, fields[3] AS qualifier,
       arg_max(array_to_string(fields[4:], ','), line_no) AS cell_value, count(*) AS lines
FROM (SELECT line_no, string_split(line, ',') AS fields FROM cell_csv)
WHERE len(fields) >= 4
GROUP BY ALL
