-- Traffic inside and outside the ring road for each month line of the report.
WITH split_lines AS (
    SELECT line_no, string_split(line_text, ';') AS fields FROM traffic_report
), headings AS (
    SELECT [@trimmed(field) FOR field IN fields] AS labels FROM split_lines WHERE line_no = 4
), figures AS (
    SELECT line_no, try_cast(fields[1] AS INTEGER) AS ano, mes,
           @grouped(fields[list_position(labels, 'Conjunto')]) AS city,
           @grouped(fields[list_position(labels, 'Exterior a M-40')]) AS outside
    FROM split_lines
    JOIN headings ON list_has_all(labels, ['Conjunto', 'Exterior a M-40'])
    JOIN dim_calendar ON anio = 2025 AND lower(mes_nombre) = lower(@trimmed(fields[2]))
    WHERE line_no > 4 AND regexp_full_match(fields[1], '[0-9]{4}')
)
SELECT line_no, ano * 100 + mes AS id_tiempo, ano, mes,
       unnest(['Interior_M40', 'Exterior_M40']) AS cinturon,
       unnest([city - outside, outside]) AS trafico
FROM figures
