WITH counts AS (
    SELECT column_name, value, count(*) AS frequency
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM deliveries)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY ALL
)
SELECT column_name,
    (SELECT count(*) FROM deliveries) AS row_count,
    ((SELECT count(*) FROM deliveries) - coalesce(sum(frequency), 0))::BIGINT AS null_count,
    count(value) AS distinct_values,
    first(value ORDER BY frequency DESC, value) AS top_value,
    coalesce(max(frequency), 0) AS top_count,
    max(length(value))::INTEGER AS max_length
FROM (SELECT column_name FROM (DESCRIBE deliveries)) LEFT JOIN counts USING (column_name)
GROUP BY column_name
