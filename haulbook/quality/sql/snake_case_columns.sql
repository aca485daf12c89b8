SELECT header_name, column_name, list_contains(declared, column_name) AS is_known,
    count(DISTINCT file_name) AS files
FROM (
    SELECT file_name, declared, unnest(spellings) AS header_name, unnest(names) AS column_name
    FROM csv_headers
)
GROUP BY ALL
