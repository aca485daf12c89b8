WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_text) AS all_lines
    FROM delivery_csv
    WHERE line_no > 1
    GROUP BY file_name
)
SELECT file_name, min(file_name) OVER copies AS original_file, count(*) OVER copies AS file_count,
    len(all_lines) AS line_count
FROM files
WINDOW copies AS (PARTITION BY all_lines)
QUALIFY file_count > 1
