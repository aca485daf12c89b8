WITH shaped AS (
    SELECT *, line_no > 1 AND trim(line_text, ' ') <> '' AS is_data
    FROM csv_fields LEFT JOIN csv_headers USING (file_name)
)
SELECT file_name, coalesce(bool_or(names = declared), false) AS header_ok,
    count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) < 9) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > 9) AS long_lines,
    count(*) FILTER (is_data AND line_text = header) AS header_repeats
FROM shaped
GROUP BY file_name
