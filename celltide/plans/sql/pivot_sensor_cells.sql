-- uses: newest_cells
SELECT tablename, rowkey,
       CASE WHEN strftime(try_strptime(rowkey[3:], '%Y-%m-%d %H:%M:%S'), '%S%Y-%m-%d %H:%M:%S') = rowkey
            THEN try_strptime(rowkey[3:], '%Y-%m-%d %H:%M:%S') END AS ts,
       max(number) FILTER (qualifier = '0x00010001') AS ch01,
       max(number) FILTER (qualifier = '0x00010002') AS ch02,
       max(number) FILTER (qualifier = '0x00010003') AS ch03,
       max(number) FILTER (qualifier = '0x00010004') AS ch04,
       max(number) FILTER (qualifier = '0x00010005') AS ch05,
       max(number) FILTER (qualifier = '0x00010006') AS ch06,
       max(number) FILTER (qualifier = '0x00010007') AS ch07,
       max(number) FILTER (qualifier = '0x00010008') AS ch08,
       max(number) FILTER (qualifier = '0x00010009') AS ch09,
       max(number) FILTER (qualifier = '0x00010010') AS ch10,
       max(number) FILTER (qualifier = '0x00010011') AS ch11,
       max(number) FILTER (qualifier = '0x00010012') AS ch12,
       max(number) FILTER (qualifier = '0x00010013') AS ch13,
       max(number) FILTER (qualifier = '0x00010014') AS ch14,
       max(number) FILTER (qualifier = '0x00010015') AS ch15,
       max(number) FILTER (qualifier = '0x00010016') AS ch16
FROM (
    SELECT *, CASE WHEN regexp_full_match(cell_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(cell_value AS DOUBLE))
                   THEN try_cast(cell_value AS DOUBLE) END AS number
    FROM newest_cells WHERE starts_with(tablename, 'plant:rig') AND family = 'INFO')
GROUP BY tablename, rowkey
