SELECT file_name, count(*) FILTER (is_valid) AS accepted_rows,
    count(*) FILTER (NOT is_valid) AS quarantined_rows,
    sum(if(is_valid, units, 0))::BIGINT AS accepted_units
FROM file_lines
GROUP BY file_name
